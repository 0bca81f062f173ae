-- uses: order_revenue
SELECT order_status,
       round((100 * sum(order_amount) / nullif(sum(sum(order_amount)) OVER (), 0))::DECIMAL(38, 10), 1)
           AS value_share_pct,
       round((100 * count(payment_amount) / count(*))::DECIMAL(38, 10), 1) AS charged_pct,
       round((100 * sum(refund_amount) FILTER (payment_amount IS NOT NULL)
              / nullif(sum(payment_amount), 0))::DECIMAL(38, 10), 1) AS returned_pct
FROM order_revenue
GROUP BY order_status
