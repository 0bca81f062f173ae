SELECT 'ORDERS' AS tbl, count(*) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM raw_orders
UNION ALL SELECT 'PAYMENTS', count(*), min(attempted_at), max(attempted_at) FROM raw_payments
UNION ALL SELECT 'REFUNDS', count(*), min(requested_at), max(requested_at) FROM raw_refunds
UNION ALL SELECT 'SHIPPING', count(*), min(shipped_at), max(shipped_at) FROM raw_shipping
