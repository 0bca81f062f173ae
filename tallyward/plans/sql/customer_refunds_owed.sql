-- uses: order_cash
SELECT customer_id, currency, count(*) AS orders,
       sum(if(order_status = 'cancelled', payment_amount - refund_amount, 0)) AS owed_cancelled,
       sum(if(order_status = 'placed', payment_amount - refund_amount, 0)) AS owed_placed,
       owed_cancelled + owed_placed AS amount_owed, min(ordered_at) AS first_ordered_at
FROM order_cash
WHERE order_status IN ('cancelled', 'placed') AND payment_amount > refund_amount
GROUP BY customer_id, currency
