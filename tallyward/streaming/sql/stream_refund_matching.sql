-- uses: completed_refunds, sales
SELECT DISTINCT refund_id, order_id, r.currency, r.refund_amount,
       date_trunc('month', r.refunded_at)::DATE AS booked_month, sale_month,
       CASE WHEN sales.order_id IS NULL THEN 'not_recognised'
            WHEN booked_month IS NULL OR sale_month IS NULL THEN 'undated'
            WHEN booked_month = sale_month THEN 'same_month'
            ELSE 'other_month' END AS posting
FROM completed_refunds r
LEFT JOIN sales USING (order_id)
