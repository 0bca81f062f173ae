-- uses: stg_payments
WITH numbered AS (
    SELECT order_id, payment_status, row_number() OVER in_turn AS attempt,
           first_value(payment_method) OVER in_turn AS first_method
    FROM (SELECT DISTINCT * FROM stg_payments WHERE order_id IS NOT NULL AND payment_status IN ('succeeded', 'failed'))
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY attempted_at NULLS LAST, payment_id)
),
until_paid AS (
    SELECT *, max(attempt) OVER (PARTITION BY order_id) AS last_attempt
    FROM numbered
    QUALIFY attempt <= ifnull(min(attempt) FILTER (payment_status = 'succeeded') OVER (PARTITION BY order_id), attempt)
)
SELECT first_method AS payment_method, attempt, count(*) FILTER (payment_status = 'succeeded') AS paid,
       count(*) FILTER (payment_status = 'failed' AND attempt = last_attempt) AS gave_up,
       count(*) AS orders_trying, paid / orders_trying AS success_rate
FROM until_paid
GROUP BY first_method, attempt
