-- uses: sales, completed_refunds
SELECT s.currency, s.paid_at, s.sale_month, r.refund_amount, r.refunded_at,
       date_trunc('month', r.refunded_at)::DATE AS booked_month,
       date_diff('month', s.sale_month, booked_month)::INTEGER AS lag_months
FROM sales s
JOIN completed_refunds r USING (order_id)
