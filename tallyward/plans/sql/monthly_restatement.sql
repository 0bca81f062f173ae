-- uses: revenue_by_month, refresh_order_revenue
WITH revised_sales AS (SELECT * FROM refresh_order_revenue WHERE revenue_category = 'recognisable')
SELECT month, ifnull(sum(gross_revenue), 0) AS gross_before, ifnull(sum(payment_amount), 0) AS gross_after,
       ifnull(sum(net_matched), 0) AS net_before, ifnull(sum(recognised_revenue), 0) AS net_after,
       net_after - net_before AS restatement
FROM (
    SELECT month, gross_revenue, net_matched FROM revenue_by_month
    UNION ALL BY NAME
    SELECT date_trunc('month', paid_at)::DATE AS month, payment_amount, recognised_revenue FROM revised_sales
    UNION ALL BY NAME
    SELECT date_trunc('month', refunded_at)::DATE AS month
    FROM completed_refunds SEMI JOIN revised_sales USING (order_id)
)
WHERE month IS NOT NULL
GROUP BY month
