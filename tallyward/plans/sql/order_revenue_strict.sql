-- uses: order_revenue
SELECT * REPLACE (
    if(revenue_category = 'recognisable' AND shipped_at IS NULL, 'charged_not_shipped', revenue_category)
        AS revenue_category,
    if(shipped_at IS NULL, 0, recognised_revenue) AS recognised_revenue)
FROM order_revenue
