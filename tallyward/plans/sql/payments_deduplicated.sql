-- uses: succeeded_payments
SELECT DISTINCT ON (order_id) * FROM succeeded_payments ORDER BY order_id, processed_at NULLS LAST, payment_id
