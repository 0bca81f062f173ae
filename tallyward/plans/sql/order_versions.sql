SELECT * EXCLUDE (received_at)
         REPLACE (lower(order_status) AS order_status, upper(currency) AS currency)
         RENAME (created_at AS ordered_at, updated_at AS status_updated_at)
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM raw_order_changes)
WHERE order_id IS NOT NULL
