"""Spark SQL definitions of the staging and intermediate models, since a catalog stores views as SQL text."""

from __future__ import annotations

from tallyward.operators.policy import (
    EVIDENCE_TESTS,
    RECOGNISABLE,
    STATUS_TEST,
    Policy,
    require_named_rules,
)
from tallyward.sources.catalog import qualify_name, to_sql_literal

STG_ORDERS = """
    SELECT order_id, customer_id, lower(order_status) AS order_status, order_amount, upper(currency) AS currency,
           created_at AS ordered_at, updated_at AS status_updated_at
    FROM {feeds}.raw_orders
"""

STG_PAYMENTS = """
    SELECT payment_id, order_id, lower(payment_status) AS payment_status, amount AS payment_amount,
           upper(currency) AS currency, lower(payment_method) AS payment_method, gateway_fee, attempted_at, processed_at
    FROM {feeds}.raw_payments
"""

STG_REFUNDS = """
    SELECT refund_id, order_id, payment_id, refund_amount, upper(currency) AS currency,
           lower(refund_reason) AS refund_reason, lower(refund_status) AS refund_status, requested_at,
           processed_at AS refunded_at
    FROM {feeds}.raw_refunds
"""

STG_SHIPPING = """
    SELECT shipment_id, order_id, lower(carrier) AS carrier, shipping_cost, lower(status) AS shipment_status,
           shipped_at, delivered_at
    FROM {feeds}.raw_shipping
"""

PAYMENTS_DEDUPLICATED = f"""
    SELECT payment_id, order_id, payment_amount, currency, payment_method, gateway_fee, attempted_at, processed_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY processed_at NULLS LAST, payment_id) AS nth
        FROM ({STG_PAYMENTS})
        WHERE payment_status = 'succeeded'
    )
    WHERE nth = 1
"""

ORDER_LEDGER = f"""
    SELECT order_id, customer_id, order_status, ordered.currency, order_amount, ordered_at, payment_amount, gateway_fee,
           processed_at AS paid_at, CAST(ifnull(refunded, 0) AS DECIMAL(28, 2)) AS refund_amount, refunded_at,
           shipped_at, delivered_at
    FROM ({STG_ORDERS}) ordered
    LEFT JOIN ({PAYMENTS_DEDUPLICATED}) USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(refund_amount) AS refunded, min(refunded_at) AS refunded_at
        FROM ({STG_REFUNDS})
        WHERE refund_status = 'completed'
        GROUP BY order_id
    ) USING (order_id)
    LEFT JOIN ({STG_SHIPPING}) USING (order_id)
"""

ORDER_REVENUE = f"""
    SELECT *, {{verdict}} AS revenue_category,
           CAST(ifnull(if(revenue_category = '{RECOGNISABLE}', payment_amount - refund_amount, 0), 0) AS DECIMAL(28, 2))
               AS recognised_revenue
    FROM ({ORDER_LEDGER})
"""

VIEWS = {
    "stg_orders": STG_ORDERS,
    "stg_payments": STG_PAYMENTS,
    "stg_refunds": STG_REFUNDS,
    "stg_shipping": STG_SHIPPING,
    "payments_deduplicated": PAYMENTS_DEDUPLICATED,
    "order_revenue": ORDER_REVENUE,
}


def build_view_sql(name: str, feeds_database: str, policy: Policy) -> str:
    """Build the model's SQL for the policy. It reads only the feeds, so each view can be published independently."""
    when_clauses = " ".join(
        f"WHEN {f'order_status = {to_sql_literal(value)}' if test == STATUS_TEST else EVIDENCE_TESTS[test]} "
        f"THEN {to_sql_literal(category)}"
        for category, test, value in require_named_rules(policy)
    )
    category_expr = (
        f"CASE {when_clauses} ELSE '{RECOGNISABLE}' END"
        if when_clauses
        else f"'{RECOGNISABLE}'"
    )
    return VIEWS[name].format(feeds=qualify_name(feeds_database), verdict=category_expr)
