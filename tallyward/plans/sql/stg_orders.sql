SELECT * REPLACE (lower(order_status) AS order_status, upper(currency) AS currency)
         RENAME (created_at AS ordered_at, updated_at AS status_updated_at)
FROM raw_orders
