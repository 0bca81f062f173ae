-- uses: sale_refunds, sale_cohorts
SELECT cell.*,
       sum(refunded) OVER (PARTITION BY cell.currency, cell.sale_month ORDER BY lag_months) AS cumulative_refunded,
       gross_revenue, cumulative_refunded / nullif(gross_revenue, 0) AS cumulative_rate
FROM (
    SELECT currency, sale_month, lag_months, count(*) AS refunds, ifnull(sum(refund_amount), 0) AS refunded
    FROM sale_refunds
    WHERE lag_months IS NOT NULL
    GROUP BY ALL
) cell
JOIN sale_cohorts cohort ON cohort.currency IS NOT DISTINCT FROM cell.currency AND cohort.sale_month = cell.sale_month
