-- uses: succeeded_payments
SELECT count(*) AS before_dedup, count(DISTINCT [order_id]) AS after_dedup FROM succeeded_payments
