-- uses: ingest_payment_webhooks
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (verdict <> 'accepted') AS rejected,
       count(DISTINCT payment_id) FILTER (verdict = 'accepted') AS attempts,
       deliveries - rejected - attempts AS redeliveries,
       count(DISTINCT payment_id) FILTER (payment_status = 'failed') AS failed_attempts,
       failed_attempts / nullif(attempts, 0) AS failure_rate
FROM ingest_payment_webhooks
JOIN (SELECT delivery_id, received_at FROM payment_webhooks) USING (delivery_id)
GROUP BY hour_start
