-- uses: order_cash
SELECT order_status, count(*) AS orders, sum(payment_amount) AS charged, sum(refund_amount) AS refunded,
       sum(payment_amount - refund_amount) AS still_held
FROM order_cash
WHERE payment_id IS NOT NULL
GROUP BY ALL
