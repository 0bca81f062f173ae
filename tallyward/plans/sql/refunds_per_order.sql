-- uses: completed_refunds
SELECT order_id, sum(refund_amount) AS refund_amount, min(refunded_at) AS first_refunded_at
FROM completed_refunds
GROUP BY ALL
