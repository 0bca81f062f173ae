"""Incremental jobs that apply order, payment and shipping change events (CDC) to stored tables.

`source` contains the feed snapshots and one batch of change events. The first run on a `target` seeds it from the
snapshots, partitioned by id range. Later runs read only the change events from `source`, and read and rewrite only the
affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.frames import union_by_name
from tallyward.operators import changes, payouts, periods
from tallyward.operators.ledger import order_ledger
from tallyward.operators.payments import payments_deduplicated, succeeded
from tallyward.operators.policy import (
    STANDARD,
    Policy,
    Rule,
    require_named_rules,
    order_revenue,
)
from tallyward.operators.wrong_charges import PLACED_LIMIT_HOURS
from tallyward.plans.books import Books
from tallyward.plans.calendar import PAYOUT_DAY
from tallyward.session import run_concurrently
from tallyward.sources.partitioned import RangeTable
from tallyward.sources.sinks import sink_table, resolve_incremental_folder
from tallyward.sources.workspace import cached, interim_tables

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CdcFeed:
    """A feed snapshot, its change feed, and the functions that stage and merge them.

    `repeats` indicates that the snapshot can contain any number of duplicates of a row. `details` lists the columns
    that revenue classification does not depend on.
    """

    name: str
    key: str
    stored_feed: str
    message_feed: str
    stage_stored: Callable[[DataFrame], DataFrame]
    stage_messages: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    repeats: bool = False
    details: tuple[str, ...] = ()

    def stored(self, books: Books) -> DataFrame:
        """Return the snapshot, staged to the merged table's schema."""
        return self.stage_stored(books.feed(self.stored_feed))

    def messages(self, books: Books) -> DataFrame:
        """Return the batch of change events, staged to the merged table's schema."""
        return self.stage_messages(books.feed(self.message_feed))

    def versions(self, books: Books) -> DataFrame:
        """Return the union of the snapshot and the change events, before merging."""
        return self.stored(books).unionByName(self.messages(books))


ORDERS = CdcFeed(
    name="orders",
    key="order_id",
    stored_feed="raw_orders",
    message_feed="raw_order_changes",
    stage_stored=changes.order_versions,
    stage_messages=changes.order_versions,
    merge=changes.merge_orders,
)
PAYMENTS = CdcFeed(
    name="payments",
    key="payment_id",
    stored_feed="raw_payments",
    message_feed="payment_webhooks",
    stage_stored=changes.payment_versions,
    stage_messages=changes.webhook_versions,
    merge=changes.merge_payments,
    repeats=True,
    details=("currency", "payment_method", "attempted_at"),
)
SHIPPING = CdcFeed(
    name="shipping",
    key="shipment_id",
    stored_feed="raw_shipping",
    message_feed="raw_shipping_changes",
    stage_stored=changes.shipment_versions,
    stage_messages=changes.shipment_versions,
    merge=changes.merge_shipments,
    details=(
        "carrier",
        "carrier_change_id",
        "shipping_cost",
        "shipping_cost_change_id",
        "shipment_status",
        "shipment_status_change_id",
    ),
)
CDC_FEEDS = (ORDERS, PAYMENTS, SHIPPING)


def _seed_table(table: RangeTable, rows: Callable[[], DataFrame]) -> RangeTable:
    if not table.exists():
        table.replace(rows())
    return table


def _merge_into_table(feed: CdcFeed, books: Books, folder: str) -> DataFrame:
    table = RangeTable(books.spark, f"{folder}/merged_{feed.name}", [feed.key])
    if not table.exists():
        return table.replace(feed.merge(feed.versions(books)))
    with interim_tables(books.spark) as materialize:
        # Materialize the batch so that Spark picks the join strategy from its actual size.
        batch_df = materialize(feed.merge(feed.messages(books)))
        table.upsert(feed.merge(table.lookup(batch_df).unionByName(batch_df)))
    return table.read()


def _quarantine_null_keys(feed: CdcFeed, books: Books, folder: str) -> None:
    null_key_df = (
        books.feed(feed.message_feed).filter(F.col(feed.key).isNull()).distinct()
    )
    RangeTable(
        books.spark, f"{folder}/quarantine/{feed.message_feed}", ["change_id"]
    ).append_new(null_key_df)


def merge_payment_webhooks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the accepted webhooks into the stored payment attempts. Idempotent under redelivery."""
    return _merge_into_table(
        PAYMENTS, Books(spark, source), resolve_incremental_folder(spark, target)
    )


def merge_order_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert late and out-of-order versions into the stored orders, and quarantine those without an order id."""
    books = Books(spark, source)
    folder = resolve_incremental_folder(spark, target)
    _quarantine_null_keys(ORDERS, books, folder)
    return _merge_into_table(ORDERS, books, folder)


def merge_shipping_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert carrier events into the stored shipments, and quarantine those without a shipment id."""
    books = Books(spark, source)
    folder = resolve_incremental_folder(spark, target)
    _quarantine_null_keys(SHIPPING, books, folder)
    return changes.drop_sequence_numbers(_merge_into_table(SHIPPING, books, folder))


def order_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the history of the periods each order spent in each status (SCD Type 2).

    Every change event is retained, since a late-arriving one can split a period that earlier ones had merged.
    """
    books = Books(spark, source)
    history = RangeTable(
        spark,
        f"{resolve_incremental_folder(spark, target)}/order_status_history",
        ["order_id"],
        skewed=True,
    )
    status_cols = ("order_id", "order_status", "status_updated_at", "change_id")
    events_df = (
        ORDERS.messages(books).select(*status_cols).dropna(subset="order_id").distinct()
    )
    change_log = RangeTable(
        spark, f"{history.path}_inputs", ["order_id", "change_id"], skewed=True
    )
    _seed_table(
        change_log, lambda: ORDERS.stored(books).select(*status_cols)
    ).append_new(events_df)
    if history.exists():
        history.upsert(
            changes.order_status_history(
                change_log.lookup(events_df.select("order_id"))
            )
        )
    else:
        history.replace(changes.order_status_history(change_log.read()))
    return history.read()


class _BatchUpsert:
    """Upserts one batch into a classification input table. Call `touched_orders`, then `records_of`, then `apply`.

    The first batch looks up its records in the snapshot, so the table is written once, with that batch applied.
    Candidate rows stay cached in `caches`, so the subsequent write does not have to search the table again.
    """

    def __init__(
        self,
        feed: CdcFeed,
        books: Books,
        folder: str,
        keep: RowFilter,
        caches: ExitStack,
    ):
        self._feed = feed
        self._keep = keep
        self._caches = caches
        snapshot_df = feed.stored(books).drop(*feed.details)
        self._table = RangeTable(
            books.spark,
            f"{folder}/{feed.name}",
            [feed.key],
            skewed=feed.repeats,
            seed=snapshot_df,
        )
        self._columns = snapshot_df.columns
        self._batch = keep(feed.merge(feed.messages(books)))

    def _search(self, table: RangeTable, keys: DataFrame) -> DataFrame:
        return self._caches.enter_context(cached(table.candidates(keys)))


class _OrderBatchUpsert(_BatchUpsert):
    """Upserts orders. The affected orders cover the batch, so classification and upsert share one lookup and merge."""

    def touched_orders(self) -> DataFrame:
        return self._batch.select("order_id")

    def records_of(self, orders: DataFrame) -> DataFrame:
        """Return the affected `orders`, with the batch applied."""
        self._nearby = self._search(self._table, orders)
        versions = [
            self._table.lookup(orders, self._nearby),
            self._batch.withColumn("from_batch", F.lit(True)),
        ]
        self._merged = self._keep(self._feed.merge(union_by_name(versions)))
        return self._merged.select(*self._columns)

    def apply(self) -> None:
        self._table.upsert(
            self._merged.filter("from_batch").select(*self._columns), among=self._nearby
        )


class _IndexedBatchUpsert(_BatchUpsert):
    """Upserts payments or shipments, which are partitioned by their own ids and need a secondary index by order id.

    The index is append-only: when a record moves to another order, its stale entry costs a lookup but is harmless.
    """

    def __init__(
        self,
        feed: CdcFeed,
        books: Books,
        folder: str,
        keep: RowFilter,
        caches: ExitStack,
    ):
        super().__init__(feed, books, folder, keep, caches)
        index = RangeTable(
            books.spark,
            f"{folder}/{feed.name}_by_order",
            ["order_id", feed.key],
            skewed=True,
        )
        self._by_order = _seed_table(index, lambda: self._entries(self._table.read()))
        self._nearby = self._search(self._table, self._batch)
        self._contenders = union_by_name(
            [keep(self._table.lookup(self._batch, self._nearby)), self._batch]
        )

    def touched_orders(self) -> DataFrame:
        """Return the current and previous order ids of the records in the batch."""
        return self._contenders.select("order_id").dropna()

    def records_of(self, orders: DataFrame) -> DataFrame:
        """Return all records relevant to the affected `orders`, with the batch applied."""
        self._listed = self._search(self._by_order, orders)
        keys = self._keep(self._by_order.lookup(orders, self._listed))
        # Cache the candidates when ids can be duplicated, because the lookup then samples them before joining.
        candidates_df = self._search(self._table, keys) if self._feed.repeats else None
        return self._feed.merge(
            union_by_name([self._table.lookup(keys, candidates_df), self._contenders])
        )

    def apply(self) -> None:
        merged_df = self._keep(
            self._feed.merge(self._contenders).select(*self._columns)
        )
        self._by_order.append_new(self._entries(merged_df), self._listed)
        self._table.upsert(merged_df, among=self._nearby)

    def _entries(self, df: DataFrame) -> DataFrame:
        """Build index entries, skipping failed payments: they never affect classification and bots create many."""
        relevant_df = df.filter(succeeded()) if self._feed is PAYMENTS else df
        return relevant_df.select("order_id", self._feed.key).dropna()


_UPSERT_CLASSES = {
    ORDERS: _OrderBatchUpsert,
    PAYMENTS: _IndexedBatchUpsert,
    SHIPPING: _IndexedBatchUpsert,
}


class VerdictTable:
    """A target's table of current revenue classifications, stored with the policy that produced them."""

    def __init__(self, books: Books, folder: str):
        self._books = books
        self._table = RangeTable(
            books.spark, f"{folder}/current_order_revenue", ["order_id"], skewed=True
        )
        self.is_new = not self._table.exists()
        if self.is_new:
            self._table.replace(books.revenue, note=require_named_rules(books.policy))

    def read(self) -> DataFrame:
        return self._table.read()

    def policy(self) -> list[Rule]:
        return [Rule(*rule) for rule in self._table.note()]

    def adopt(self, policy: Policy) -> None:
        """Reclassify all rows if the policy has changed. The rows and the rules are committed atomically."""
        if require_named_rules(policy) != self.policy():
            self._table.recompute(
                partial(order_revenue, policy=policy), note=require_named_rules(policy)
            )

    def refresh(self) -> None:
        """Reclassify the orders affected by the batch of change events.

        The input tables are committed after the classifications. Until then they still hold the previous order id of
        a reassigned payment or shipment, so a retry after an interrupted run reprocesses that order too.
        """
        books = self._books
        spark = self._books.spark
        inputs_path = f"{self._table.path}_inputs"
        refunds = RangeTable(spark, f"{inputs_path}/refunds", ["order_id"], skewed=True)
        _seed_table(
            refunds,
            lambda: books.refunds.select(
                "order_id", "refund_status", "refund_amount", "refunded_at"
            ),
        )
        with interim_tables(spark) as materialize, ExitStack() as caches:
            init_actions = {
                feed: partial(
                    _UPSERT_CLASSES[feed], feed, books, inputs_path, materialize, caches
                )
                for feed in CDC_FEEDS
            }
            upserts = run_concurrently(spark, init_actions).values()
            affected_orders = materialize(
                union_by_name(upsert.touched_orders() for upsert in upserts).distinct()
            )
            lookup_actions = {
                upsert: partial(upsert.records_of, affected_orders)
                for upsert in upserts
            }
            orders, payments, shipping = run_concurrently(
                spark, lookup_actions
            ).values()
            # Cache the shipments: the ledger samples them before joining, which would run the lookup and merge twice.
            with cached(
                shipping.select("order_id", "shipped_at", "delivered_at")
            ) as shipment_times:
                ledger = order_ledger(
                    orders,
                    payments_deduplicated(payments),
                    refunds.lookup(affected_orders),
                    shipment_times,
                )
                reclassified_df = materialize(order_revenue(ledger, self.policy()))
            with cached(self._table.candidates(affected_orders)) as candidates_df:
                self._table.upsert(reclassified_df, among=candidates_df)
            run_concurrently(spark, {upsert: upsert.apply for upsert in upserts})


def refresh_order_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy | None = None,
) -> DataFrame:
    """Update the stored revenue classifications from the change events, without recomputing unaffected orders.

    Uses the policy stored with the table (initially the standard one), unless `policy` overrides it.
    """
    verdict_table = VerdictTable(
        Books(spark, source), resolve_incremental_folder(spark, target)
    )
    if policy is not None:
        verdict_table.adopt(policy)
    verdict_table.refresh()
    return verdict_table.read()


def monthly_restatement(
    spark: SparkSession, source: str, policy: Policy = STANDARD
) -> DataFrame:
    """Report how the change events restate the monthly revenue reported from the snapshots."""
    books = Books(spark, source, policy)
    orders, payments, shipping = (
        feed.merge(feed.versions(books)) for feed in CDC_FEEDS
    )
    restated_df = order_revenue(
        order_ledger(orders, payments_deduplicated(payments), books.refunds, shipping),
        policy,
    )
    return periods.monthly_restatement(
        books.monthly, periods.revenue_by_month(restated_df, books.refunds)
    )


def refund_payout_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = PAYOUT_DAY,
    limit_hours: float = PLACED_LIMIT_HOURS,
) -> DataFrame:
    """Issue refund instructions for the outstanding balance of cancelled and stalled orders, at most once per order.

    Instructions are appended to `payout_instructions`. Orders with an open dispute are written to `payouts_on_hold`.
    """
    books = Books(spark, source)
    folder = resolve_incremental_folder(spark, target)
    orders, payments = (feed.merge(feed.versions(books)) for feed in (ORDERS, PAYMENTS))
    payouts_df = payouts.refund_payouts(
        orders, payments, books.refunds, books.feed("chargebacks"), as_of, limit_hours
    )
    payouts_df = sink_table(payouts_df, "refund_payout_run", folder)
    instructions = RangeTable(spark, f"{folder}/payout_instructions", ["order_id"])
    instructions.append_new(payouts_df.filter(F.col("action") == payouts.REFUND))
    sink_table(
        payouts_df.filter(F.col("action") == payouts.HOLD), "payouts_on_hold", folder
    )
    return payouts_df
