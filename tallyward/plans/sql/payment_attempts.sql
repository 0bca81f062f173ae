-- uses: order_attempts
SELECT attempt_outcome, count(*) AS orders, sum(failed_attempts)::BIGINT AS failed_attempts,
       ((200 * sum(total_attempts) + orders) // (2 * orders))::BIGINT * 0.01 AS avg_attempts_per_order,
       sum(order_amount) AS order_value
FROM order_attempts
GROUP BY attempt_outcome
