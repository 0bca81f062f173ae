-- uses: revenue_bridge
SELECT max(amount) FILTER (step = 1) AS gateway_total, max(amount) FILTER (step = 7) AS defensible_revenue,
       gateway_total - defensible_revenue AS overstatement,
       round((100 * overstatement / nullif(gateway_total, 0))::DECIMAL(38, 10), 1) AS overstatement_pct,
       max(amount) FILTER (step = 9) AS net_of_fees
FROM revenue_bridge
