-- uses: stg_orders, succeeded_payments
SELECT DISTINCT payment_id, order_id, customer_id, payment_amount, p.currency, processed_at AS paid_at,
       status_updated_at AS cancelled_at, paid_at > cancelled_at AS charged_after_cancel
FROM succeeded_payments p
JOIN stg_orders USING (order_id)
WHERE order_status = 'cancelled'
