-- uses: order_cash
SELECT order_id, customer_id, currency, ordered_at,
       date_sub('hour', ordered_at, TIMESTAMP '2025-01-04 18:00:00') AS hours_in_placed,
       payment_amount, payment_amount - refund_amount AS still_held
FROM order_cash
WHERE order_status = 'placed' AND payment_amount IS NOT NULL
  AND ordered_at + INTERVAL 48 HOUR < TIMESTAMP '2025-01-04 18:00:00'
