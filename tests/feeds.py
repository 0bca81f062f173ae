"""Builders for small input tables. All values are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward.sources.schemas import SCHEMAS

DEFAULT_DATE = "2024-01-10"


def order(
    order_id,
    status="completed",
    amount="100",
    currency="USD",
    created=DEFAULT_DATE,
    updated=DEFAULT_DATE,
    customer=1,
):
    return dict(
        order_id=order_id,
        customer_id=customer,
        order_status=status,
        order_amount=amount,
        currency=currency,
        created_at=created,
        updated_at=updated,
    )


def payment(
    payment_id,
    order_id,
    status="succeeded",
    amount="100",
    fee="3.20",
    at=DEFAULT_DATE,
    currency="USD",
    method="card",
    tried=DEFAULT_DATE,
):
    return dict(
        payment_id=payment_id,
        order_id=order_id,
        payment_status=status,
        amount=amount,
        currency=currency,
        payment_method=method,
        gateway_fee=fee,
        attempted_at=tried,
        processed_at=at,
    )


def failed_payment(payment_id, order_id, **overrides):
    return payment(
        payment_id,
        order_id,
        **{"status": "failed", "fee": "0", "at": None, **overrides},
    )


def refund(
    refund_id,
    order_id,
    amount="10",
    at=DEFAULT_DATE,
    status="completed",
    currency="USD",
    reason="damaged",
):
    return dict(
        refund_id=refund_id,
        order_id=order_id,
        refund_amount=amount,
        currency=currency,
        refund_reason=reason,
        refund_status=status,
        requested_at=at,
        processed_at=at,
    )


def shipment(
    shipment_id,
    order_id,
    shipped=DEFAULT_DATE,
    delivered=DEFAULT_DATE,
    carrier="Swift",
    cost="5",
    status="delivered",
):
    return dict(
        shipment_id=shipment_id,
        order_id=order_id,
        carrier=carrier,
        shipping_cost=cost,
        status=status,
        shipped_at=shipped,
        delivered_at=delivered,
    )


def dispute(
    dispute_id, payment_id, outcome="lost", amount="100", raised="2024-03-10", fee="15"
):
    return dict(
        dispute_id=dispute_id,
        payment_id=payment_id,
        raised_at=raised,
        amount=amount,
        fee=fee,
        outcome=outcome,
    )


def policy_rule_rows(policy_name, policy):
    return [
        dict(
            policy_name=policy_name,
            rule_order=index,
            rule_test=test,
            rule_value=value,
            revenue_category=category,
        )
        for index, (category, test, value) in enumerate(policy)
    ]


def change_event(change_id, record, received_at="2025-01-05"):
    return dict(change_id=change_id, received_at=received_at, **record)


def webhook(delivery_id, payment_id, order_id, body, received_at="2025-01-05"):
    payload = json.dumps(body) if isinstance(body, dict) else body
    return dict(
        delivery_id=delivery_id,
        payment_id=payment_id,
        order_id=order_id,
        received_at=received_at,
        body=payload,
    )


def settlement_body(amount="100.00", at="2025-01-05T10:00:00", status="succeeded"):
    return dict(
        payment_status=status,
        amount=amount,
        currency="usd",
        gateway_fee="3.20",
        processed_at=at,
    )


def _cast_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def to_arrow_table(feed: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[feed])
    return pa.table(
        {
            field.name: [_cast_value(row.get(field.name), field.type) for row in rows]
            for field in schema
        },
        schema,
    )


def append_feed_file(
    source: str | Path, feed: str, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Atomically add a file to a feed's folder, so running streams never see a partial write."""
    folder = Path(source, f"{feed}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else to_arrow_table(feed, rows)
    filename = f"part-{len(list(folder.iterdir())):03d}.parquet"
    pq.write_table(table, folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)


def make_simple_sales(count: int) -> dict[str, list]:
    """Build feeds for `count` orders, each with one payment and one shipment."""
    return {
        "raw_orders": [order(n) for n in range(count)],
        "raw_payments": [payment(n, n) for n in range(count)],
        "raw_shipping": [shipment(n, n) for n in range(count)],
    }


def write_feeds(
    source: Path, tables: Mapping[str, Sequence[Mapping] | pa.Table]
) -> str:
    for feed in SCHEMAS:
        append_feed_file(source, feed, tables.get(feed, []))
    return str(source)
