SELECT order_id, created_at, year(created_at)::INTEGER AS yr, yr <> 2024 AS out_of_range FROM raw_orders
