"""Revenue reconciliation on PySpark: derive auditable revenue from order, payment, refund and carrier feeds."""

from tallyward.operators.policy import STANDARD, STRICT, Rule
from tallyward.plans.books import Books
from tallyward.session import build_session

__all__ = ["STANDARD", "STRICT", "Books", "Rule", "build_session"]
