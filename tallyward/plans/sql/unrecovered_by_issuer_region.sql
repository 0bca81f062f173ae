-- uses: ingest_payment_webhooks, succeeded_payments
SELECT issuer_region, count(*) AS orders_with_failure, count(*) - count(paid.order_id) AS never_recovered,
       never_recovered / orders_with_failure AS never_recovered_rate
FROM (
    SELECT DISTINCT ON (order_id) order_id, issuer_region
    FROM ingest_payment_webhooks
    WHERE payment_status = 'failed' AND order_id IS NOT NULL
    ORDER BY order_id, delivery_id
)
LEFT JOIN (
    SELECT order_id FROM succeeded_payments
    UNION SELECT order_id FROM ingest_payment_webhooks WHERE payment_status = 'succeeded'
) paid USING (order_id)
GROUP BY issuer_region
