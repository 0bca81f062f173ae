-- uses: refund_cohort_matrix
WITH cohorts AS (
    SELECT *, date_diff('month', sale_month, DATE '2024-12-01') AS age FROM sale_cohorts WHERE age >= 0
),
cells AS (
    SELECT cohorts.*, lag_months, refunded
    FROM cohorts
    LEFT JOIN refund_cohort_matrix m
        ON m.currency IS NOT DISTINCT FROM cohorts.currency AND m.sale_month = cohorts.sale_month
),
rates AS (
    SELECT currency, lag_months, sum(refunded) / (
        SELECT nullif(sum(old.gross_revenue), 0) FROM cohorts old
        WHERE old.currency IS NOT DISTINCT FROM cells.currency AND old.age >= cells.lag_months
    ) AS rate
    FROM cells
    WHERE lag_months BETWEEN 1 AND age
    GROUP BY currency, lag_months
)
SELECT currency, sale_month, gross_revenue, ifnull(sum(refunded) FILTER (lag_months <= age), 0) AS refunded_to_date,
       gross_revenue * (
           SELECT ifnull(sum(rate), 0) FROM rates
           WHERE rates.currency IS NOT DISTINCT FROM cells.currency AND rates.lag_months > cells.age
       ) AS reserve,
       ifnull(sum(refunded) FILTER (lag_months > age), 0) AS refunded_later
FROM cells
GROUP BY currency, sale_month, gross_revenue, age
