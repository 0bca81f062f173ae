-- uses: stg_orders
SELECT * EXCLUDE (customer_id, order_amount, currency),
       date_sub('hour', date_trunc('hour', ordered_at), date_trunc('hour', status_updated_at)) AS hours_difference
FROM stg_orders
WHERE status_updated_at < ordered_at
