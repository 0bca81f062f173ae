-- uses: order_cash, stg_shipping
SELECT 'delivered_without_ship_date' AS anomaly, count(DISTINCT order_id) AS orders
FROM order_cash JOIN stg_shipping USING (order_id) WHERE shipped_at IS NULL AND delivered_at IS NOT NULL
UNION ALL
SELECT 'updated_before_created', count(*) FROM order_cash WHERE status_updated_at < ordered_at
UNION ALL
SELECT 'cancelled_charged_no_shipment', count(payment_amount)
FROM order_cash ANTI JOIN stg_shipping USING (order_id) WHERE order_status = 'cancelled'
UNION ALL
SELECT 'never_charged', count(*) FROM order_cash WHERE payment_amount IS NULL
