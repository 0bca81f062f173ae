"""Define the data quality checks for the models and report the status of each check."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyward.functions.frames import explode_records, union_by_name
from tallyward.functions.groups import aggregate_per_id
from tallyward.functions.money import or_zero
from tallyward.operators import checks
from tallyward.operators.bridge import further_deductions
from tallyward.operators.policy import CATEGORIES, Policy, get_withheld_categories

PASS, WARN, ERROR = "pass", "warn", "error"
CHECK_TYPES = (
    "unique",
    "not_null",
    "accepted_values",
    "relationships",
    "bridge_balances",
    "timestamp_order",
)

# The values that the recognition policy expects. Any other value silently falls through its rules.
ORDER_STATUSES = ("completed", "confirmed", "cancelled", "placed")
CURRENCIES = ("USD", "GBP", "EUR")
PAYMENT_STATUSES = ("succeeded", "failed")

_OBSERVATION_SCHEMA = "struct<check: int, in_parent: boolean, value: string>"


@dataclass(frozen=True)
class Check:
    """A data quality assertion on one column of a model.

    `accepted` lists the allowed values for an `accepted_values` check, and `parent` names the model referenced by
    a `relationships` check. If `within` is set, a `unique` check uses the composite key (`column`, `within`).
    """

    relation: str
    column: str
    check_type: str
    severity: str = ERROR
    accepted: tuple[str, ...] = ()
    parent: str | None = None
    within: str | None = None

    def __post_init__(self) -> None:
        if self.check_type not in CHECK_TYPES:
            raise ValueError(
                f"Unknown check type {self.check_type!r}; expected one of {CHECK_TYPES}"
            )

    @property
    def name(self) -> str:
        """The qualified name used to select the check, such as `stg_orders.order_id.unique`."""
        return f"{self.relation}.{self.column}.{self.check_type}"


def _build_not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [Check(relation, column, "not_null") for column in columns]


def _keys(relation: str, *columns: str) -> list[Check]:
    return [
        Check(relation, column, "unique") for column in columns
    ] + _build_not_null_checks(relation, *columns)


SUITE = (
    *_keys("stg_orders", "order_id"),
    *_build_not_null_checks("stg_orders", "order_amount"),
    Check("stg_orders", "order_status", "accepted_values", accepted=ORDER_STATUSES),
    Check("stg_orders", "currency", "accepted_values", accepted=CURRENCIES),
    # The order platform has known clock drift. It does not affect revenue, so it must not block a run.
    Check("stg_orders", "status_updated_at", "timestamp_order", severity=WARN),
    *_keys("stg_payments", "payment_id"),
    *_build_not_null_checks("stg_payments", "order_id"),
    Check(
        "stg_payments", "payment_status", "accepted_values", accepted=PAYMENT_STATUSES
    ),
    Check("stg_payments", "order_id", "relationships", parent="stg_orders"),
    *_keys("stg_refunds", "refund_id"),
    *_build_not_null_checks("stg_refunds", "order_id", "refund_amount"),
    Check("stg_refunds", "order_id", "relationships", parent="stg_orders"),
    *_keys("stg_shipping", "shipment_id", "order_id"),
    *_keys("payments_deduplicated", "payment_id", "order_id"),
    *_keys("order_revenue", "order_id"),
    *_build_not_null_checks("order_revenue", "recognised_revenue"),
    Check("order_revenue", "revenue_category", "accepted_values", accepted=CATEGORIES),
    *_keys("revenue_bridge", "step"),
    *_build_not_null_checks("revenue_bridge", "line_item", "amount"),
    Check("revenue_bridge", "amount", "bridge_balances"),
    *_keys("revenue_bridge_by_currency", "currency"),
    *_build_not_null_checks(
        "revenue_bridge_by_currency", "gateway_total", "defensible_revenue"
    ),
    *_keys("revenue_by_month", "month"),
    *_keys("payment_attempts", "attempt_outcome"),
)


def build_policy_suite(policy: Policy, by_category: bool = False) -> list[Check]:
    """Build a check suite that accepts the policy's categories and allows a revenue bridge line item for each.

    Set `by_category` when the bridge lists all withheld categories under one step.
    """

    def adapt_check(check: Check) -> Check:
        if check.name == "order_revenue.revenue_category.accepted_values":
            return replace(
                check, accepted=(*CATEGORIES, *get_withheld_categories(policy))
            )
        if check.name == "revenue_bridge.step.unique" and (
            by_category or further_deductions(policy)
        ):
            return replace(check, within="line_item")
        return check

    return [adapt_check(check) for check in SUITE]


def select_checks(
    patterns: Iterable[str], suite: Sequence[Check] = SUITE
) -> list[Check]:
    """Return the checks whose name, model or type matches any glob pattern, or all checks if no patterns are given."""
    selected: set[Check] = set()
    for pattern in patterns:
        matches = {
            check
            for check in suite
            if any(
                fnmatchcase(label, pattern)
                for label in (check.name, check.relation, check.check_type)
            )
        }
        if not matches:
            raise ValueError(f"No check matches {pattern!r}")
        selected |= matches
    return [check for check in suite if check in selected or not selected]


def _build_check_filter(check: Check) -> Column:
    """Build a predicate for the rows a check needs: violations, or non-null values to compare across rows."""
    match check.check_type:
        case "not_null":
            return F.isnull(check.column)
        case "accepted_values":
            return checks.is_unexpected_value(check.column, check.accepted)
        case "timestamp_order":
            return checks.updated_before_created()
    return F.isnotnull(check.column)


def _count_key_failures(
    relations: Mapping[str, DataFrame], column: str, suite: Mapping[int, Check]
) -> DataFrame:
    """Count uniqueness and referential integrity failures on a key column, using one count per key and relation."""
    names = list(
        dict.fromkeys(
            name
            for check in suite.values()
            for name in (check.relation, check.parent)
            if name
        )
    )
    keys = union_by_name(
        relations[name].select(column, F.lit(index).alias("source"))
        for index, name in enumerate(names)
    )
    count_exprs = [
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(names)
    ]
    key_counts = aggregate_per_id(keys, column, *count_exprs)

    def count_failures(check: Check) -> Column:
        if check.check_type == "unique":
            return (F.col(check.relation) > 1).cast("bigint")
        return F.when(F.col(check.parent) == 0, F.col(check.relation)).otherwise(0)

    results = [
        {"check": check_id, "failures": count_failures(check)}
        for check_id, check in suite.items()
    ]
    return key_counts.filter(sum(result["failures"] for result in results) > 0).select(
        explode_records(results)
    )


def _extract_observations(
    relation: str, df: DataFrame, suite: Mapping[int, Check]
) -> DataFrame:
    """Emit one observation per input row and matching check filter, in a single scan of the relation."""
    records = []
    for check_id, check in suite.items():
        value = (
            F.col(check.column)
            if check.check_type in ("unique", "accepted_values", "relationships")
            else None
        )
        value = F.struct(check.column, check.within) if check.within else F.lit(value)
        observation = F.struct(
            F.lit(check_id), F.lit(relation == check.parent), value.cast("string")
        )
        records.append(
            F.when(_build_check_filter(check), observation.cast(_OBSERVATION_SCHEMA))
        )
    filtered = df.filter(reduce(or_, map(_build_check_filter, suite.values())))
    return filtered.select(F.inline(F.array(*records))).filter(F.isnotnull("check"))


def _count_non_key_failures(
    relations: Mapping[str, DataFrame], suite: Mapping[int, Check]
) -> DataFrame:
    """Count failures for value, null and timestamp checks. For large models, only failing rows are shuffled."""

    def has_check_type(check_type: str) -> Column:
        return F.col("check").isin(
            [
                check_id
                for check_id, check in suite.items()
                if check.check_type == check_type
            ]
        )

    by_relation: dict[str, dict[int, Check]] = defaultdict(dict)
    for check_id, check in suite.items():
        for relation in filter(None, (check.relation, check.parent)):
            by_relation[relation][check_id] = check
    occurrences = F.count("*")
    failures = (
        F.when(has_check_type("unique"), (occurrences > 1).cast("bigint"))
        .when(has_check_type("accepted_values"), 1)
        .when(~F.bool_or("in_parent"), occurrences)
    )
    observations = union_by_name(
        _extract_observations(name, relations[name], subset)
        for name, subset in by_relation.items()
    )
    return (
        observations.groupBy("check", "value")
        .agg(failures.alias("failures"))
        .drop("value")
    )


def _iter_failure_counts(
    relations: Mapping[str, DataFrame], suite: Sequence[Check]
) -> Iterator[DataFrame]:
    key_checks: dict[str, dict[int, Check]] = defaultdict(dict)
    non_key_checks = {}
    for check_id, check in enumerate(suite):
        df = relations[check.relation]
        is_key_column = (
            isinstance(df.schema[check.column].dataType, LongType) and not check.within
        )
        if check.check_type == "bridge_balances":
            yield checks.check_bridge_balances(df).select(
                explode_records([{"check": check_id, "failures": 1}])
            )
        elif check.check_type in ("unique", "relationships") and is_key_column:
            key_checks[check.column][check_id] = check
        else:
            non_key_checks[check_id] = check
    yield from (
        _count_key_failures(relations, column, column_checks)
        for column, column_checks in key_checks.items()
    )
    if non_key_checks:
        yield _count_non_key_failures(relations, non_key_checks)


def quality_report(
    relations: Mapping[str, DataFrame], suite: Sequence[Check] = SUITE
) -> DataFrame:
    """Return one row per check with its failure count and status.

    Each model is scanned several times per checked key column and once for all other checks, so materialise
    expensive models first.
    """
    failure_counts = union_by_name(_iter_failure_counts(relations, suite)).filter(
        F.col("failures") > 0
    )
    failure_counts = failure_counts.groupBy("check").agg(
        F.sum("failures").alias("failures")
    )

    check_metadata = [
        dict(
            check=check_id,
            relation=c.relation,
            column_name=c.column,
            check_type=c.check_type,
            severity=c.severity,
        )
        for check_id, c in enumerate(suite)
    ]
    status = F.when(F.isnull("failures"), PASS).otherwise(F.col("severity"))
    return (
        failure_counts.sparkSession.createDataFrame(
            pa.Table.from_pylist(check_metadata)
        )
        .join(failure_counts, "check", "left")
        .withColumns({"failures": or_zero("failures"), "status": status})
        .orderBy("check")
        .drop("check")
    )
