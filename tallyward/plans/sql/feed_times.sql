SELECT 'raw_orders' AS source, updated_at AS loaded_at FROM raw_orders
UNION SELECT 'raw_payments', attempted_at FROM raw_payments
UNION SELECT 'raw_refunds', processed_at FROM raw_refunds
UNION SELECT 'raw_shipping', shipped_at FROM raw_shipping
