SELECT * FROM raw_orders ORDER BY order_id LIMIT 20
