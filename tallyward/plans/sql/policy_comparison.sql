-- uses: order_revenue
SELECT if(revenue_category = 'recognisable' AND shipped_at IS NULL, 'charged_not_shipped', revenue_category)
           AS category_a,
       revenue_category AS category_b, count(*) AS orders, ifnull(sum(payment_amount), 0) AS cash_collected,
       sum(if(shipped_at IS NULL, 0, recognised_revenue)) AS recognised_a, sum(recognised_revenue) AS recognised_b
FROM order_revenue
GROUP BY ALL
