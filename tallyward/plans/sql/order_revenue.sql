-- uses: order_ledger
SELECT *,
       CASE WHEN payment_amount IS NULL THEN 'never_charged'
            WHEN order_status = 'cancelled' THEN 'cancelled_but_charged'
            WHEN order_status = 'placed' THEN 'placed_but_charged'
            WHEN coalesce(shipped_at, delivered_at) IS NULL THEN 'charged_not_shipped'
            ELSE 'recognisable' END AS revenue_category,
       if(revenue_category = 'recognisable', payment_amount - refund_amount, 0) AS recognised_revenue
FROM order_ledger
