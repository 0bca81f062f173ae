-- uses: order_revenue
SELECT 'stg_orders' AS relation, 'order_id' AS column_name, order_id AS row_id FROM stg_orders WHERE order_id IS NULL
UNION ALL SELECT 'stg_orders', 'order_amount', order_id FROM stg_orders WHERE order_amount IS NULL
UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM stg_payments WHERE payment_id IS NULL
UNION ALL SELECT 'stg_payments', 'order_id', payment_id FROM stg_payments WHERE order_id IS NULL
UNION ALL SELECT 'stg_refunds', 'refund_id', refund_id FROM stg_refunds WHERE refund_id IS NULL
UNION ALL SELECT 'stg_refunds', 'order_id', refund_id FROM stg_refunds WHERE order_id IS NULL
UNION ALL SELECT 'stg_refunds', 'refund_amount', refund_id FROM stg_refunds WHERE refund_amount IS NULL
UNION ALL SELECT 'stg_shipping', 'shipment_id', shipment_id FROM stg_shipping WHERE shipment_id IS NULL
UNION ALL SELECT 'stg_shipping', 'order_id', shipment_id FROM stg_shipping WHERE order_id IS NULL
UNION ALL SELECT 'payments_deduplicated', 'payment_id', payment_id FROM payments_deduplicated WHERE payment_id IS NULL
UNION ALL SELECT 'payments_deduplicated', 'order_id', payment_id FROM payments_deduplicated WHERE order_id IS NULL
UNION ALL SELECT 'order_revenue', 'order_id', order_id FROM order_revenue WHERE order_id IS NULL
UNION ALL SELECT 'order_revenue', 'recognised_revenue', order_id FROM order_revenue WHERE recognised_revenue IS NULL
