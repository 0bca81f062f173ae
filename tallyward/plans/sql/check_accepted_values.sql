-- uses: order_revenue
SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_orders' AS relation, 'order_status' AS column_name, order_status AS value FROM stg_orders
    WHERE order_status NOT IN ('completed', 'confirmed', 'cancelled', 'placed')
    UNION ALL SELECT 'stg_orders', 'currency', currency FROM stg_orders
    WHERE currency NOT IN ('USD', 'GBP', 'EUR')
    UNION ALL SELECT 'stg_payments', 'payment_status', payment_status FROM stg_payments
    WHERE payment_status NOT IN ('succeeded', 'failed')
    UNION ALL SELECT 'order_revenue', 'revenue_category', revenue_category FROM order_revenue
    WHERE revenue_category NOT IN
        ('recognisable', 'cancelled_but_charged', 'placed_but_charged', 'charged_not_shipped', 'never_charged')
)
GROUP BY ALL
