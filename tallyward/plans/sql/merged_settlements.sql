-- uses: merge_payment_webhooks
SELECT DISTINCT ON (order_id) *
FROM merge_payment_webhooks
WHERE payment_status = 'succeeded'
ORDER BY order_id, processed_at NULLS LAST, payment_id
