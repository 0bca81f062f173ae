"""The model dependency graph, from the raw feeds to the four reports."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.groups import in_bounded_tasks
from tallyward.operators import bridge, ledger, payments, periods, staging
from tallyward.operators.policy import STANDARD, Policy, order_revenue, is_recognisable
from tallyward.sources.feeds import read_feed
from tallyward.sources.schemas import STORED_FEEDS
from tallyward.sources.workspace import materialise


class Model(NamedTuple):
    """A published relation: its layer, the `Books` attribute that defines it, and whether it depends on the ledger."""

    layer: str
    attribute: str
    reads_ledger: bool = False

    @property
    def is_table(self) -> bool:
        """Whether the model is materialised as a table. Marts are tables; upstream layers are views."""
        return self.layer == "marts"


MODELS = {
    "stg_orders": Model("staging", "orders"),
    "stg_payments": Model("staging", "payments"),
    "stg_refunds": Model("staging", "refunds"),
    "stg_shipping": Model("staging", "shipping"),
    "payments_deduplicated": Model("intermediate", "settled"),
    "order_revenue": Model("intermediate", "revenue", reads_ledger=True),
    "revenue_bridge": Model("marts", "bridge", reads_ledger=True),
    "revenue_bridge_by_currency": Model(
        "marts", "bridge_by_currency", reads_ledger=True
    ),
    "revenue_by_month": Model("marts", "monthly", reads_ledger=True),
    "payment_attempts": Model("marts", "attempt_report"),
}


class Books:
    """Lazy DataFrames for the feeds at `source` and all models derived from them under one policy."""

    def __init__(self, spark: SparkSession, source: str, policy: Policy = STANDARD):
        self.spark = spark
        self.source = source
        self.policy = policy

    def feed(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        return read_feed(self.spark, self.source, name)

    def stored_feeds(self) -> dict[str, DataFrame]:
        """Return the four raw feeds, keyed by name."""
        return {name: self.feed(name) for name in STORED_FEEDS}

    def model(self, name: str) -> DataFrame:
        """Return a model by its published name in `MODELS`."""
        if name not in MODELS:
            raise ValueError(f"Unknown model {name!r}; expected one of {list(MODELS)}")
        return getattr(self, MODELS[name].attribute)

    def models(self, names: Iterable[str] = MODELS) -> dict[str, DataFrame]:
        """Return the requested models, keyed by name. Defaults to all of `MODELS`."""
        return {name: self.model(name) for name in names}

    def shared_by(self, names: Collection[str]) -> Books:
        """Return `SharedBooks` to avoid recomputation if several of these models read the ledger, otherwise `self`."""
        ledger_reader_count = sum(
            model.reads_ledger for name, model in MODELS.items() if name in names
        )
        return (
            SharedBooks(self.spark, self.source, self.policy)
            if ledger_reader_count > 1
            else self
        )

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return staging.stg_orders(self.feed("raw_orders"))

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment attempt."""
        return staging.stg_payments(self.feed("raw_payments"))

    @cached_property
    def refunds(self) -> DataFrame:
        """One row per refund, of any status."""
        return staging.stg_refunds(self.feed("raw_refunds"))

    @cached_property
    def shipping(self) -> DataFrame:
        """One row per shipment."""
        return staging.stg_shipping(self.feed("raw_shipping"))

    @cached_property
    def settled(self) -> DataFrame:
        """Each order's earliest successful payment."""
        return payments.payments_deduplicated(self.payments)

    @cached_property
    def attempts(self) -> DataFrame:
        """One row per order with its payment attempt counts and outcome."""
        return in_bounded_tasks(
            payments.order_attempts, "order_id", self.orders, self.payments
        )

    @cached_property
    def cash(self) -> DataFrame:
        """One row per order with its settlement and refund total."""
        return ledger.order_cash(self.orders, self.settled, self.refunds)

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per order and shipment, with settlement and refund total."""
        return ledger.order_ledger(
            self.orders, self.settled, self.refunds, self.shipping
        )

    @cached_property
    def revenue(self) -> DataFrame:
        """The ledger with each row's revenue category and recognised amount."""
        return order_revenue(self.ledger, self.policy)

    @cached_property
    def detailed_revenue(self) -> DataFrame:
        """The classified ledger with full order, settlement and shipment details."""
        detailed_ledger = ledger.build_detailed_ledger(
            self.orders, self.settled, self.refunds, self.shipping
        )
        return order_revenue(detailed_ledger, self.policy)

    @cached_property
    def sales(self) -> DataFrame:
        """The rows of `detailed_revenue` that qualify for revenue recognition."""
        return self.detailed_revenue.filter(is_recognisable())

    @cached_property
    def bridge(self) -> DataFrame:
        """The line items that reconcile the gateway total to recognised revenue and fees."""
        return bridge.build_bridge_lines(
            self._bridge_totals(by_currency=False), self.policy
        )

    @cached_property
    def bridge_by_currency(self) -> DataFrame:
        """The revenue bridge with one row per currency."""
        return bridge.build_currency_lines(
            self._bridge_totals(by_currency=True), self.policy
        )

    def _bridge_totals(self, by_currency: bool) -> DataFrame:
        ledger_df = ledger.build_ledger_with_orphans(
            self.orders, self.settled, self.refunds, self.shipping
        )
        extra_deductions = bridge.further_deductions(self.policy)
        return bridge.compute_single_pass_totals(
            order_revenue(ledger_df, self.policy),
            self.payments,
            extra_deductions,
            by_currency,
        )

    @cached_property
    def monthly(self) -> DataFrame:
        """One row per month, with refunds attributed both to their booking month and to the month of the sale."""
        return periods.revenue_by_month(self.revenue, self.refunds)

    @cached_property
    def attempt_report(self) -> DataFrame:
        """One row per order-level payment attempt outcome."""
        return payments.payment_attempts(self.attempts)


class SharedBooks(Books):
    """A `Books` variant that shares intermediate results across reports to avoid repeating the ledger's shuffles.

    Shared results are materialised to scratch storage on first use, pruned to the columns that the reports and
    their checks need. Each step therefore reads materialised data, and its task count scales with the input size.
    """

    @cached_property
    def settled(self) -> DataFrame:
        settled = in_bounded_tasks(
            payments.payments_deduplicated,
            "order_id",
            self.payments,
            shortlist=payments.settlement_candidates,
        )
        return materialise(settled.drop("attempted_at"))

    @cached_property
    def ledger(self) -> DataFrame:
        return in_bounded_tasks(
            ledger.order_ledger,
            "order_id",
            self.orders,
            self.settled,
            self.refunds,
            self.shipping,
        )

    @cached_property
    def revenue(self) -> DataFrame:
        amount_columns = (
            "payment_amount",
            "gateway_fee",
            "refund_amount",
            "recognised_revenue",
        )
        return materialise(
            super().revenue.select(
                "order_id", "currency", "paid_at", "revenue_category", *amount_columns
            )
        )

    @cached_property
    def _currency_totals(self) -> DataFrame:
        extra_deductions = bridge.further_deductions(self.policy)
        return materialise(
            bridge.compute_bridge_totals(
                self.revenue, self.payments, self.settled, extra_deductions, "currency"
            )
        )

    def _bridge_totals(self, by_currency: bool) -> DataFrame:
        return (
            self._currency_totals
            if by_currency
            else bridge.sum_across_currencies(self._currency_totals)
        )

    @cached_property
    def monthly(self) -> DataFrame:
        return periods.revenue_by_month(self.revenue, self.refunds, stored=True)
