SELECT * FROM raw_payments
