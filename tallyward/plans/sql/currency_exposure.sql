-- uses: revenue_bridge_by_currency
SELECT currency, defensible_revenue,
       round((100 * overstatement / nullif(gateway_total, 0))::DECIMAL(38, 10), 1) AS overstatement_pct,
       round((100 * defensible_revenue / nullif(sum(defensible_revenue) OVER (), 0))::DECIMAL(38, 10), 1)
           AS revenue_share_pct
FROM revenue_bridge_by_currency
