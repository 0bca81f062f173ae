-- uses: revenue_bridge, revenue_bridge_by_currency, revenue_by_month, payment_attempts
SELECT 'stg_orders' AS model, 'staging' AS layer, 'view' AS materialisation, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_payments', 'staging', 'view', count(*) FROM stg_payments
UNION ALL SELECT 'stg_refunds', 'staging', 'view', count(*) FROM stg_refunds
UNION ALL SELECT 'stg_shipping', 'staging', 'view', count(*) FROM stg_shipping
UNION ALL SELECT 'payments_deduplicated', 'intermediate', 'view', count(*) FROM payments_deduplicated
UNION ALL SELECT 'order_revenue', 'intermediate', 'view', count(*) FROM order_revenue
UNION ALL SELECT 'revenue_bridge', 'marts', 'table', count(*) FROM revenue_bridge
UNION ALL SELECT 'revenue_bridge_by_currency', 'marts', 'table', count(*) FROM revenue_bridge_by_currency
UNION ALL SELECT 'revenue_by_month', 'marts', 'table', count(*) FROM revenue_by_month
UNION ALL SELECT 'payment_attempts', 'marts', 'table', count(*) FROM payment_attempts
