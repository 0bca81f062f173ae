"""Declared schemas of the input tables.

Every field is nullable, so that an invalid row reaches the data quality checks instead of failing the scan. Amounts
are in the row's own currency, and all timestamps are in UTC, stored without a time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()

# The four feed snapshots that every report is built from.
STORED_FEEDS = ("raw_orders", "raw_payments", "raw_refunds", "raw_shipping")


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ORDER_FIELDS = dict(
    order_id=ID, customer_id=ID, order_status=TEXT, order_amount=AMOUNT, currency=TEXT
)
_SHIPMENT_FIELDS = dict(
    shipment_id=ID,
    order_id=ID,
    carrier=TEXT,
    shipping_cost=AMOUNT,
    status=TEXT,
    shipped_at=TIME,
    delivered_at=TIME,
)

SCHEMAS = {
    "raw_orders": _build_schema(**_ORDER_FIELDS, created_at=TIME, updated_at=TIME),
    "raw_payments": _build_schema(
        payment_id=ID,
        order_id=ID,
        payment_status=TEXT,
        amount=AMOUNT,
        currency=TEXT,
        payment_method=TEXT,
        gateway_fee=AMOUNT,
        attempted_at=TIME,
        processed_at=TIME,
    ),
    "raw_refunds": _build_schema(
        refund_id=ID,
        order_id=ID,
        payment_id=ID,
        refund_amount=AMOUNT,
        currency=TEXT,
        refund_reason=TEXT,
        refund_status=TEXT,
        requested_at=TIME,
        processed_at=TIME,
    ),
    "raw_shipping": _build_schema(**_SHIPMENT_FIELDS),
    "raw_order_changes": _build_schema(
        change_id=ID,
        **_ORDER_FIELDS,
        created_at=TIME,
        updated_at=TIME,
        received_at=TIME,
    ),
    "raw_shipping_changes": _build_schema(
        change_id=ID, **_SHIPMENT_FIELDS, received_at=TIME
    ),
    "payment_webhooks": _build_schema(
        delivery_id=ID, payment_id=ID, order_id=ID, received_at=TIME, body=TEXT
    ),
    "raw_order_backfill": _build_schema(
        **_ORDER_FIELDS, created_epoch=LongType(), updated_epoch=LongType()
    ),
    "chargebacks": _build_schema(
        dispute_id=ID,
        payment_id=ID,
        raised_at=TIME,
        amount=AMOUNT,
        currency=TEXT,
        fee=AMOUNT,
        outcome=TEXT,
    ),
    "fx_rates": _build_schema(
        rate_date=DateType(), currency=TEXT, rate_type=TEXT, usd_rate=DecimalType(12, 6)
    ),
    "recognition_rules": _build_schema(
        policy_name=TEXT,
        rule_order=IntegerType(),
        rule_test=TEXT,
        rule_value=TEXT,
        revenue_category=TEXT,
    ),
}
