-- uses: stg_payments
SELECT failure_date, count(*) AS orders_with_failure, count(*) FILTER (paid) AS recovered,
       orders_with_failure - recovered AS never_recovered, recovered / orders_with_failure AS recovery_rate
FROM (
    SELECT (min(attempted_at) FILTER (payment_status = 'failed'))::DATE AS failure_date,
           bool_or(payment_status = 'succeeded') AS paid
    FROM stg_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE failure_date IS NOT NULL
GROUP BY failure_date
