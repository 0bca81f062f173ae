"""Split staged feeds into clean rows that pass every error-severity check and quarantined rows with a reason."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.joins import skew_join_lookup
from tallyward.operators.checks import is_unexpected_value
from tallyward.operators.quality import CURRENCIES, ORDER_STATUSES, PAYMENT_STATUSES
from tallyward.sources.workspace import materialise

CLEAN, REPEAT = "clean", "repeat"

# Heavily duplicated rows are exploded in chunks of this size to distribute the work across the cluster.
COPIES_PER_CHUNK = 100_000


class QuarantineSplit(NamedTuple):
    """A staged feed split so that each row is in exactly one output. Quarantined rows have a `disposition`."""

    clean: DataFrame
    quarantined: DataFrame


def _resolve_disposition(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching quarantine rule, or `CLEAN` if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items()), F.lit(CLEAN)
    ).alias("disposition")


def _is_clean() -> Column:
    return F.col("disposition") == CLEAN


def _any_null(*columns: str) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Emit each row `copies - 1` times with the `REPEAT` disposition."""
    copies, offset = F.col("copies"), F.col("written")
    chunks = df.filter(copies > 1).withColumn(
        "written", F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_CHUNK)))
    )
    dispositions = F.array_repeat(
        F.lit(REPEAT), F.least(copies - offset, F.lit(COPIES_PER_CHUNK)).cast("int")
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("disposition", F.explode(dispositions))
        .drop("written")
    )


def _split_rows(
    rows: DataFrame, id_col: str, order_lookup: DataFrame, rules: Mapping[str, Column]
) -> QuarantineSplit:
    """Split `rows` using rules that depend on `order_lookup`. Rows with the same id are assumed to be identical.

    Only ids are shuffled to find invalid or duplicate rows. The flagged ids are normally few enough to broadcast,
    so most of the feed goes from the scan to its clean table without a shuffle.
    """
    grouped = skew_join_lookup(rows, order_lookup, "order_id").groupBy(
        "order_id", id_col, _resolve_disposition(rules)
    )
    id_counts = grouped.agg(F.count("*").alias("copies")).drop("order_id")
    flagged_ids = materialise(id_counts.filter(~_is_clean() | (F.col("copies") > 1)))
    flagged_rows = materialise(
        skew_join_lookup(rows, flagged_ids, id_col, "inner").distinct()
    )
    deduplicated = flagged_rows.filter(_is_clean()).select(*rows.columns)
    return QuarantineSplit(
        clean=skew_join_lookup(rows, flagged_ids, id_col, "left_anti").unionByName(
            deduplicated
        ),
        quarantined=flagged_rows.filter(~_is_clean())
        .unionByName(_explode_duplicates(flagged_rows))
        .drop("copies"),
    )


def split_orders(orders: DataFrame) -> QuarantineSplit:
    """Quarantine orders with a null id or amount, or an unknown status or currency."""
    rules = {
        "missing_value": _any_null("order_id", "order_amount"),
        "unknown_value": is_unexpected_value("order_status", ORDER_STATUSES)
        | is_unexpected_value("currency", CURRENCIES),
    }
    classified = orders.select("*", _resolve_disposition(rules))
    return QuarantineSplit(
        clean=classified.filter(_is_clean()).drop("disposition"),
        quarantined=classified.filter(~_is_clean()),
    )


def _get_clean_order_ids(orders: DataFrame) -> DataFrame:
    return split_orders(orders).clean.select(
        "order_id", F.lit(True).alias("clean_order")
    )


def split_payments(payments: DataFrame, orders: DataFrame) -> QuarantineSplit:
    """Quarantine payment attempts that are duplicates, have an unknown status or match no clean order."""
    rules = {
        "missing_value": _any_null("order_id"),
        "unknown_value": is_unexpected_value("payment_status", PAYMENT_STATUSES),
        "no_clean_order": _any_null("clean_order"),
    }
    return _split_rows(payments, "payment_id", _get_clean_order_ids(orders), rules)


def split_refunds(refunds: DataFrame, orders: DataFrame) -> QuarantineSplit:
    """Quarantine refunds that are duplicates, have a null amount or match no clean order."""
    rules = {
        "missing_value": _any_null("order_id", "refund_amount"),
        "no_clean_order": _any_null("clean_order"),
    }
    return _split_rows(refunds, "refund_id", _get_clean_order_ids(orders), rules)


def split_shipping(shipping: DataFrame) -> QuarantineSplit:
    """Quarantine shipments with a null order id and all but the first shipment of each order."""
    rules = {
        "missing_value": _any_null("order_id"),
        "extra_shipment": F.col("shipment_id") != F.col("first_id"),
    }
    first_shipments = shipping.groupBy("order_id").agg(
        F.min("shipment_id").alias("first_id")
    )
    return _split_rows(shipping, "shipment_id", first_shipments, rules)
