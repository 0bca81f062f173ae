-- uses: order_cash
SELECT currency, order_status,
       CASE WHEN days >= 180 THEN '180 or more' WHEN days >= 90 THEN '90 to 180' WHEN days >= 30 THEN '30 to 90'
            WHEN days < 30 THEN 'under 30' ELSE 'unknown' END AS days_held,
       count(*) AS orders, sum(payment_amount - refund_amount) AS amount_owed
FROM (SELECT *, DATE '2025-01-04' - paid_at::DATE AS days FROM order_cash)
WHERE order_status IN ('cancelled', 'placed') AND payment_amount > refund_amount
GROUP BY ALL
