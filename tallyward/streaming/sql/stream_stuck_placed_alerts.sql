-- uses: ingest_payment_webhooks
WITH used AS (
    SELECT order_id, lower(order_status) = 'placed' AS is_placed, updated_at
    FROM raw_order_changes
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND updated_at IS NOT NULL
),
placed AS (
    SELECT order_id, min(updated_at) AS placed_at, placed_at + INTERVAL 48 HOUR AS deadline
    FROM used
    WHERE is_placed
    GROUP BY order_id
),
paid AS (
    SELECT order_id, min(processed_at) AS paid_at
    FROM ingest_payment_webhooks
    WHERE payment_status = 'succeeded' AND payment_amount IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, placed_at, deadline, paid_at,
       min(updated_at) FILTER (NOT is_placed AND updated_at > deadline) AS resolved_at
FROM placed
JOIN paid USING (order_id)
JOIN used USING (order_id)
WHERE deadline < (SELECT max(updated_at) FROM used)
GROUP BY order_id, placed_at, deadline, paid_at
HAVING NOT bool_or(NOT is_placed AND updated_at BETWEEN placed_at AND deadline)
