-- uses: stg_payments
SELECT * EXCLUDE (payment_status) FROM stg_payments WHERE payment_status = 'succeeded'
