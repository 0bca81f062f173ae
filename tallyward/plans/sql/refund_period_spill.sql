-- uses: sale_refunds
SELECT count(*) AS refunds, count(*) FILTER (lag_months <> 0) AS cross_month_refunds,
       round((100 * cross_month_refunds / nullif(refunds, 0))::DECIMAL(38, 10), 1) AS cross_month_pct,
       ifnull(sum(refund_amount) FILTER (refunded_at >= '2025-01-01'), 0) AS amount_after_period
FROM sale_refunds
WHERE paid_at < '2025-01-01'
