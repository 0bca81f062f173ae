SELECT order_status, count(*) AS orders, sum(order_amount) AS value FROM raw_orders GROUP BY ALL
