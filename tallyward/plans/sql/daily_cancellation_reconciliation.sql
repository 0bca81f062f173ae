-- uses: order_cash
SELECT *,
       if(cancel_date IS NULL, NULL, sum(outstanding) OVER (PARTITION BY currency ORDER BY cancel_date NULLS LAST))
           AS running_outstanding
FROM (
    SELECT status_updated_at::DATE AS cancel_date, currency, count(*) AS cancelled_orders,
           count(payment_amount) AS charged_orders, ifnull(sum(payment_amount), 0) AS charged,
           sum(if(payment_amount IS NULL, 0, refund_amount)) AS refunded, charged - refunded AS outstanding
    FROM order_cash
    WHERE order_status = 'cancelled'
    GROUP BY cancel_date, currency
)
