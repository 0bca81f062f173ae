-- uses: stg_payments, ingest_payment_webhooks
SELECT DISTINCT ON (payment_id) *
FROM (
    SELECT * FROM stg_payments
    UNION ALL BY NAME SELECT * EXCLUDE (verdict, issuer_region) FROM ingest_payment_webhooks WHERE verdict = 'accepted'
)
ORDER BY payment_id, delivery_id DESC NULLS LAST
