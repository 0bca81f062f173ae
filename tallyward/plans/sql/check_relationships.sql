SELECT *
FROM (
    SELECT 'stg_payments' AS relation, payment_id AS row_id, order_id FROM raw_payments
    UNION ALL SELECT 'stg_refunds', refund_id, order_id FROM raw_refunds
)
ANTI JOIN raw_orders USING (order_id)
WHERE order_id IS NOT NULL
