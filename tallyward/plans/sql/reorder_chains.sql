-- uses: stg_orders, order_attempts
WITH RECURSIVE successors AS (
    SELECT order_id, lead(order_id) OVER basket AS successor
    FROM stg_orders
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL AND order_amount IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW basket AS (PARTITION BY customer_id, currency, order_amount ORDER BY ordered_at, order_id)
    QUALIFY lead(ordered_at) OVER basket <= ordered_at + INTERVAL 168 HOUR
),
walk AS (
    SELECT order_id, order_id AS final_order_id, 0::BIGINT AS hops, attempt_outcome AS final_outcome
    FROM order_attempts
    WHERE attempt_outcome = 'all_attempts_failed'
    UNION ALL
    SELECT walk.order_id, successor, hops + 1, attempt_outcome
    FROM walk
    JOIN successors ON successors.order_id = final_order_id
    JOIN order_attempts ON order_attempts.order_id = successor
    WHERE final_outcome = 'all_attempts_failed'
)
SELECT DISTINCT ON (order_id) *, final_outcome IN ('first_time_success', 'recovered_after_retry') AS recovered
FROM walk
ORDER BY order_id, hops DESC
