-- uses: order_revenue
SELECT *, date_trunc('month', paid_at)::DATE AS sale_month FROM order_revenue WHERE revenue_category = 'recognisable'
