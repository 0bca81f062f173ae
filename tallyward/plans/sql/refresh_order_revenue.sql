-- uses: merge_order_changes, merged_settlements, merge_shipping_changes, refunds_per_order
SELECT *,
       CASE WHEN payment_amount IS NULL THEN 'never_charged'
            WHEN order_status = 'cancelled' THEN 'cancelled_but_charged'
            WHEN order_status = 'placed' THEN 'placed_but_charged'
            WHEN coalesce(shipped_at, delivered_at) IS NULL THEN 'charged_not_shipped'
            ELSE 'recognisable' END AS revenue_category,
       if(revenue_category = 'recognisable', payment_amount - refund_amount, 0) AS recognised_revenue
FROM (
    SELECT o.* EXCLUDE (status_updated_at, change_id, order_amount, ordered_at), order_amount, ordered_at,
           payment_amount, gateway_fee, processed_at AS paid_at, ifnull(refund_amount, 0) AS refund_amount,
           first_refunded_at AS refunded_at, shipped_at, delivered_at
    FROM merge_order_changes o
    LEFT JOIN merged_settlements USING (order_id)
    LEFT JOIN refunds_per_order USING (order_id)
    LEFT JOIN merge_shipping_changes USING (order_id)
)
