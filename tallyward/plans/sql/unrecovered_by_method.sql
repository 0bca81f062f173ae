-- uses: order_attempts
SELECT payment_method, currency, count(*) AS orders_with_failure,
       count(*) FILTER (successful_attempts = 0) AS never_recovered,
       never_recovered / orders_with_failure AS never_recovered_rate,
       ifnull(sum(order_amount) FILTER (successful_attempts = 0), 0) AS uncollected_value
FROM order_attempts
JOIN (SELECT order_id, currency FROM stg_orders) USING (order_id)
JOIN (
    SELECT DISTINCT ON (order_id) order_id, payment_method
    FROM stg_payments
    ORDER BY order_id, attempted_at NULLS LAST, payment_id
) USING (order_id)
WHERE attempt_outcome IN ('recovered_after_retry', 'all_attempts_failed')
GROUP BY payment_method, currency
