-- uses: order_attempts
SELECT count(*) AS orders_with_failure, count(*) FILTER (successful_attempts > 0) AS recovered,
       orders_with_failure - recovered AS never_recovered,
       round((100 * recovered / nullif(orders_with_failure, 0))::DECIMAL(38, 10), 1) AS recovery_pct
FROM order_attempts
WHERE attempt_outcome IN ('recovered_after_retry', 'all_attempts_failed')
