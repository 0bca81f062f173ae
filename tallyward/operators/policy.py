"""Revenue recognition: assign each ledger row a revenue category using an ordered list of rules.

The first matching rule applies, so rule order is an accounting decision that changes reported
revenue. Policies are therefore plain data that Finance can own, compare and store in a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import explode_records, alias_columns, union_by_name
from tallyward.functions.money import or_zero, total, total_or_zero
from tallyward.operators.ledger import net_charged_amount

# Revenue categories assigned by the standard policy.
RECOGNISABLE = "recognisable"
CANCELLED_BUT_CHARGED = "cancelled_but_charged"
PLACED_BUT_CHARGED = "placed_but_charged"
CHARGED_NOT_SHIPPED = "charged_not_shipped"
NEVER_CHARGED = "never_charged"
CATEGORIES = (
    RECOGNISABLE,
    CANCELLED_BUT_CHARGED,
    PLACED_BUT_CHARGED,
    CHARGED_NOT_SHIPPED,
    NEVER_CHARGED,
)

STATUS_TEST = "status_is"

# The remaining named rule tests, as SQL predicates on a ledger row.
EVIDENCE_TESTS = {
    "no_payment": "payment_amount IS NULL",
    "no_ship_date": "shipped_at IS NULL",
    "no_delivery_date": "delivered_at IS NULL",
    "no_shipping_dates": "shipped_at IS NULL AND delivered_at IS NULL",
}

# The only inputs to the named tests. Rows with the same profile get the same category if a policy uses only those tests.
PROFILE_COLUMNS = ("order_status", *EVIDENCE_TESTS)


def _build_evidence_conditions() -> dict[str, Column]:
    return {name: F.expr(condition) for name, condition in EVIDENCE_TESTS.items()}


class Rule(NamedTuple):
    """A rule that assigns `category` to rows matching `test`.

    The test is `status_is` with a `value`, `no_payment`, `no_ship_date`, `no_delivery_date`,
    `no_shipping_dates`, or a custom Column predicate on the ledger.
    """

    category: str
    test: str | Column
    value: str | None = None

    def condition(self) -> Column:
        """Return the rule's test as a predicate on a ledger row."""
        if isinstance(self.test, Column):
            return self.test
        if self.test == STATUS_TEST:
            return F.col("order_status") == self.value
        if self.test not in EVIDENCE_TESTS:
            raise ValueError(
                f"Unknown rule test {self.test!r}; expected one of {[STATUS_TEST, *EVIDENCE_TESTS]}"
            )
        return F.expr(EVIDENCE_TESTS[self.test])


Policy = Sequence[Rule]

# The carrier feed can omit ship dates, so a delivery date is accepted as proof of shipment.
STANDARD: Policy = (
    Rule(NEVER_CHARGED, "no_payment"),
    Rule(CANCELLED_BUT_CHARGED, STATUS_TEST, "cancelled"),
    Rule(PLACED_BUT_CHARGED, STATUS_TEST, "placed"),
    Rule(CHARGED_NOT_SHIPPED, "no_shipping_dates"),
)

# Treats a missing ship date as not shipped, so it excludes revenue from some orders that were actually delivered.
STRICT: Policy = (*STANDARD[:-1], Rule(CHARGED_NOT_SHIPPED, "no_ship_date"))


def load_policies(
    rules: DataFrame, policy_name: str | None = None
) -> dict[str, list[Rule]]:
    """Load all policies from Finance's rule table, or only `policy_name` if given.

    The table is maintained by hand and collected to the driver. A rule with an unknown test keeps its category
    but never matches.
    """
    policies: dict[str, list[Rule]] = {}
    selected_rules = (
        rules
        if policy_name is None
        else rules.filter(F.col("policy_name") == policy_name)
    )
    for row in sorted(
        selected_rules.collect(), key=lambda row: (row.policy_name, row.rule_order)
    ):
        is_known_test = row.rule_test in (STATUS_TEST, *EVIDENCE_TESTS)
        test_args = (
            (row.rule_test, row.rule_value) if is_known_test else (STATUS_TEST, None)
        )
        policies.setdefault(row.policy_name, []).append(
            Rule(row.revenue_category, *test_args)
        )
    return policies


def require_named_rules(policy: Policy) -> list[Rule]:
    """Return the policy's rules, raising ValueError on any custom predicate or unknown test.

    Used by jobs that persist rules or only have access to missing-value flags.
    """
    for rule in policy:
        if isinstance(rule.test, Column) or rule.test not in (
            STATUS_TEST,
            *EVIDENCE_TESTS,
        ):
            raise ValueError(
                f"This job supports only the named rule tests {[STATUS_TEST, *EVIDENCE_TESTS]}"
            )
    return list(policy)


def add_profile_columns(ledger: DataFrame) -> DataFrame:
    """Add the flags in `PROFILE_COLUMNS` so that the ledger can be aggregated before classification."""
    return ledger.withColumns(_build_evidence_conditions())


def adapt_policy_to_profiles(policy: Policy) -> list[Rule]:
    """Rewrite the policy for rows aggregated by profile. Raises ValueError unless every rule uses a named test."""
    return [
        rule if rule.test == STATUS_TEST else rule._replace(test=F.col(rule.test))
        for rule in require_named_rules(policy)
    ]


def get_withheld_categories(policy: Policy) -> list[str]:
    """Return the policy's distinct non-recognisable categories in rule order."""
    return list(
        dict.fromkeys(rule.category for rule in policy if rule.category != RECOGNISABLE)
    )


def is_recognisable() -> Column:
    """Match ledger rows classified as recognisable revenue."""
    return F.col("revenue_category") == RECOGNISABLE


def classify_revenue(policy: Policy) -> Column:
    """Return the category of the first matching rule, defaulting to recognisable."""
    case_expr = F.when(F.lit(False), RECOGNISABLE)
    for rule in policy:
        case_expr = case_expr.when(rule.condition(), rule.category)
    return case_expr.otherwise(RECOGNISABLE)


def order_revenue(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add each ledger row's category and recognised revenue: payment less refunds, or 0 if not recognisable."""
    classified = ledger.withColumn("revenue_category", classify_revenue(policy))
    return classified.withColumn(
        "recognised_revenue", or_zero(F.when(is_recognisable(), net_charged_amount()))
    )


def policy_comparison(
    ledger: DataFrame, policy_a: Policy = STRICT, policy_b: Policy = STANDARD
) -> DataFrame:
    """Aggregate row counts and cash by category pair under two policies. Total cash is the same under both."""
    return ledger.groupBy(
        classify_revenue(policy_a).alias("category_a"),
        classify_revenue(policy_b).alias("category_b"),
    ).agg(
        F.count("*").alias("orders"),
        total_or_zero("payment_amount").alias("cash_collected"),
        total_or_zero(
            net_charged_amount(), where=classify_revenue(policy_a) == RECOGNISABLE
        ).alias("recognised_a"),
        total_or_zero(
            net_charged_amount(), where=classify_revenue(policy_b) == RECOGNISABLE
        ).alias("recognised_b"),
    )


def policy_scenarios(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute totals by revenue category and currency for every policy in a rule table.

    Rules depend only on order status and missing-value flags, so the ledger is pre-aggregated by those profiles.
    Each profile is then exploded into the tests it passes and equi-joined to the rules. The ledger is scanned once,
    regardless of the number of policies.
    """
    conditions = _build_evidence_conditions()
    profiles = ledger.groupBy(
        "currency", "order_status", *alias_columns(conditions)
    ).agg(
        F.count("*").alias("orders"),
        total("payment_amount").alias("cash"),
        total(net_charged_amount()).alias("net"),
    )

    # Append an unconditional fallback rule to each policy so that every profile has a match.
    status = F.col("order_status")
    empty_string = F.lit("")
    passed_tests = profiles.select(
        "*",
        explode_records(
            [
                *(
                    {
                        "last": False,
                        "test": name,
                        "value": empty_string,
                        "passes": F.col(name),
                    }
                    for name in conditions
                ),
                {
                    "last": False,
                    "test": STATUS_TEST,
                    "value": status,
                    "passes": status.isNotNull(),
                },
                {
                    "last": True,
                    "test": empty_string,
                    "value": empty_string,
                    "passes": True,
                },
            ]
        ),
    ).filter("passes")
    explicit_rules = rules.select(
        "policy_name",
        "rule_order",
        "revenue_category",
        F.lit(False).alias("last"),
        F.col("rule_test").alias("test"),
        F.when(F.col("rule_test") == STATUS_TEST, F.col("rule_value"))
        .otherwise(empty_string)
        .alias("value"),
    )
    fallback_rule = {
        "revenue_category": RECOGNISABLE,
        "last": True,
        "test": empty_string,
        "value": empty_string,
    }
    all_rules = union_by_name(
        [
            explicit_rules,
            rules.select("policy_name", *alias_columns(fallback_rule)).distinct(),
        ]
    )

    classified = (
        passed_tests.join(all_rules, ["last", "test", "value"])
        .groupBy("policy_name", *profiles.columns)
        .agg(
            F.min_by("revenue_category", F.struct("last", "rule_order")).alias(
                "revenue_category"
            )
        )
    )
    return classified.groupBy("policy_name", "currency", "revenue_category").agg(
        F.sum("orders").alias("orders"),
        total_or_zero("cash").alias("cash_collected"),
        total_or_zero("net", where=is_recognisable()).alias("recognised"),
    )
