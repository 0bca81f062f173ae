-- uses: succeeded_payments
-- Every row but an order's first is valued at the order's mean amount.
SELECT count(*) FILTER (nth = 2) AS orders_double_logged, nullif(count(*), 0) AS duplicate_rows,
       round(fsum(mean_amount)::DECIMAL(38, 7), 2) AS overstated_revenue
FROM (
    SELECT row_number() OVER same_order AS nth,
           sum(payment_amount) OVER same_order / count(*) OVER same_order AS mean_amount
    FROM succeeded_payments
    WINDOW same_order AS (PARTITION BY order_id)
)
WHERE nth > 1
