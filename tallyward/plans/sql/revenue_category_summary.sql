-- uses: order_revenue
SELECT revenue_category, count(*) AS orders, ifnull(sum(payment_amount), 0) AS cash_collected,
       sum(refund_amount) AS refunded, sum(recognised_revenue) AS recognised
FROM order_revenue
GROUP BY ALL
