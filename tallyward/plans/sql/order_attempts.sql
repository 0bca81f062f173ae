-- uses: stg_orders, stg_payments
SELECT order_id, order_status, order_amount,
       count(payment_id) AS total_attempts,
       count(*) FILTER (payment_status = 'failed') AS failed_attempts,
       count(*) FILTER (payment_status = 'succeeded') AS successful_attempts,
       if(successful_attempts > 0,
          if(failed_attempts > 0, 'recovered_after_retry', 'first_time_success'),
          if(total_attempts > 0, 'all_attempts_failed', 'no_payment_attempted')) AS attempt_outcome
FROM stg_orders
LEFT JOIN stg_payments USING (order_id)
GROUP BY order_id, order_status, order_amount
