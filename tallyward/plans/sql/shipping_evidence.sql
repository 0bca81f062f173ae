-- uses: order_cash, stg_shipping
SELECT order_status, count(*) AS paid_orders, count(shipment_id) AS has_shipment_row,
       count(shipped_at) AS has_ship_date, count(delivered_at) AS has_delivery_date,
       sum(if(shipped_at IS NULL, payment_amount, 0)) AS cash_never_shipped
FROM order_cash
LEFT JOIN stg_shipping USING (order_id)
WHERE payment_id IS NOT NULL
GROUP BY ALL
