-- uses: stg_orders, stg_payments, stg_refunds, stg_shipping
WITH classified_orders AS (
    SELECT order_id,
           CASE WHEN order_amount IS NULL THEN 'missing_value'
                WHEN order_status NOT IN ('completed', 'confirmed', 'cancelled', 'placed')
                  OR currency NOT IN ('USD', 'GBP', 'EUR') THEN 'unknown_value'
                ELSE 'clean' END AS order_disposition
    FROM stg_orders
)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_orders' AS relation, order_disposition AS disposition FROM classified_orders
    UNION ALL
    SELECT 'stg_payments',
           CASE WHEN row_number() OVER (PARTITION BY payment_id) > 1 THEN 'repeat'
                WHEN order_id IS NULL THEN 'missing_value'
                WHEN payment_status NOT IN ('succeeded', 'failed') THEN 'unknown_value'
                WHEN order_disposition = 'clean' THEN 'clean'
                ELSE 'no_clean_order' END
    FROM stg_payments LEFT JOIN classified_orders USING (order_id)
    UNION ALL
    SELECT 'stg_refunds',
           CASE WHEN row_number() OVER (PARTITION BY refund_id) > 1 THEN 'repeat'
                WHEN order_id IS NULL OR refund_amount IS NULL THEN 'missing_value'
                WHEN order_disposition = 'clean' THEN 'clean'
                ELSE 'no_clean_order' END
    FROM stg_refunds LEFT JOIN classified_orders USING (order_id)
    UNION ALL
    SELECT 'stg_shipping',
           CASE WHEN order_id IS NULL THEN 'missing_value'
                WHEN shipment_id > min(shipment_id) OVER (PARTITION BY order_id) THEN 'extra_shipment'
                ELSE 'clean' END
    FROM stg_shipping
)
GROUP BY ALL
