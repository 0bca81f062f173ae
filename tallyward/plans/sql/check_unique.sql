-- uses: order_revenue
SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_orders' AS relation, 'order_id' AS column_name, order_id AS value FROM stg_orders
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM stg_payments
    UNION ALL SELECT 'stg_refunds', 'refund_id', refund_id FROM stg_refunds
    UNION ALL SELECT 'stg_shipping', 'shipment_id', shipment_id FROM stg_shipping
    UNION ALL SELECT 'stg_shipping', 'order_id', order_id FROM stg_shipping
    UNION ALL SELECT 'payments_deduplicated', 'order_id', order_id FROM payments_deduplicated
    UNION ALL SELECT 'payments_deduplicated', 'payment_id', payment_id FROM payments_deduplicated
    UNION ALL SELECT 'order_revenue', 'order_id', order_id FROM order_revenue
)
GROUP BY ALL
HAVING count(value) > 1
