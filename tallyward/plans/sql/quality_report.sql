-- uses: check_unique, check_not_null, check_accepted_values, check_relationships, check_bridge_balances
-- uses: check_timestamp_order, revenue_bridge_by_currency, revenue_by_month, payment_attempts
WITH suite (relation, column_name, check_types) AS (
    VALUES ('stg_orders', 'order_id', ['unique', 'not_null']),
           ('stg_orders', 'order_amount', ['not_null']),
           ('stg_orders', 'order_status', ['accepted_values']),
           ('stg_orders', 'currency', ['accepted_values']),
           ('stg_orders', 'status_updated_at', ['timestamp_order']),
           ('stg_payments', 'payment_id', ['unique', 'not_null']),
           ('stg_payments', 'order_id', ['not_null', 'relationships']),
           ('stg_payments', 'payment_status', ['accepted_values']),
           ('stg_refunds', 'refund_id', ['unique', 'not_null']),
           ('stg_refunds', 'order_id', ['not_null', 'relationships']),
           ('stg_refunds', 'refund_amount', ['not_null']),
           ('stg_shipping', 'shipment_id', ['unique', 'not_null']),
           ('stg_shipping', 'order_id', ['unique', 'not_null']),
           ('payments_deduplicated', 'payment_id', ['unique', 'not_null']),
           ('payments_deduplicated', 'order_id', ['unique', 'not_null']),
           ('order_revenue', 'order_id', ['unique', 'not_null']),
           ('order_revenue', 'recognised_revenue', ['not_null']),
           ('order_revenue', 'revenue_category', ['accepted_values']),
           ('revenue_bridge', 'step', ['unique', 'not_null']),
           ('revenue_bridge', 'line_item', ['not_null']),
           ('revenue_bridge', 'amount', ['not_null', 'bridge_balances']),
           ('revenue_bridge_by_currency', 'currency', ['unique', 'not_null']),
           ('revenue_bridge_by_currency', 'gateway_total', ['not_null']),
           ('revenue_bridge_by_currency', 'defensible_revenue', ['not_null']),
           ('revenue_by_month', 'month', ['unique', 'not_null']),
           ('payment_attempts', 'attempt_outcome', ['unique', 'not_null'])
),
report_cells (relation, column_name, value) AS (
    SELECT 'revenue_bridge', unnest(['step', 'line_item', 'amount']), unnest([step::TEXT, line_item, amount::TEXT])
    FROM revenue_bridge
    UNION ALL
    SELECT 'revenue_bridge_by_currency', unnest(['currency', 'gateway_total', 'defensible_revenue']),
           unnest([currency, gateway_total::TEXT, defensible_revenue::TEXT])
    FROM revenue_bridge_by_currency
    UNION ALL SELECT 'revenue_by_month', 'month', month::TEXT FROM revenue_by_month
    UNION ALL SELECT 'payment_attempts', 'attempt_outcome', attempt_outcome FROM payment_attempts
),
violations (relation, column_name, check_type) AS (
    SELECT relation, column_name, 'unique' FROM check_unique
    UNION ALL SELECT relation, column_name, 'not_null' FROM check_not_null
    UNION ALL SELECT relation, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT relation, 'order_id', 'relationships' FROM check_relationships
    UNION ALL SELECT 'revenue_bridge', 'amount', 'bridge_balances' FROM check_bridge_balances
    UNION ALL SELECT 'stg_orders', 'status_updated_at', 'timestamp_order' FROM check_timestamp_order
    UNION ALL SELECT relation, column_name, 'not_null' FROM report_cells WHERE value IS NULL
    UNION ALL SELECT relation, column_name, 'unique' FROM report_cells
              GROUP BY relation, column_name, value HAVING count(value) > 1
)
SELECT relation, column_name, check_type, if(check_type = 'timestamp_order', 'warn', 'error') AS severity,
       count(violations.relation) AS failures, if(failures = 0, 'pass', severity) AS status
FROM (SELECT relation, column_name, unnest(check_types) AS check_type FROM suite)
LEFT JOIN violations USING (relation, column_name, check_type)
GROUP BY relation, column_name, check_type
