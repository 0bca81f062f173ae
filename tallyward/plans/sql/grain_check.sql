-- uses: stg_orders, stg_payments, stg_refunds, stg_shipping
SELECT 'stg_orders' AS relation, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys FROM stg_orders
UNION ALL SELECT 'stg_payments', count(*), count(DISTINCT order_id) FROM stg_payments
UNION ALL SELECT 'stg_refunds', count(*), count(DISTINCT order_id) FROM stg_refunds
UNION ALL SELECT 'stg_shipping', count(*), count(DISTINCT order_id) FROM stg_shipping
