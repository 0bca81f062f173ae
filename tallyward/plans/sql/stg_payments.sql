SELECT * REPLACE (lower(payment_status) AS payment_status, upper(currency) AS currency,
                  lower(payment_method) AS payment_method)
         RENAME (amount AS payment_amount)
FROM raw_payments
