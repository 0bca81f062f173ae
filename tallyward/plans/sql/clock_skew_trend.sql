-- uses: stg_orders
SELECT date_trunc('week', ordered_at)::DATE AS week_start, count(*) AS orders,
       count(*) FILTER (status_updated_at < ordered_at) AS skewed_orders,
       count(*) FILTER (status_updated_at + INTERVAL 24 HOUR <= ordered_at) AS replayed_orders,
       skewed_orders / orders AS skew_rate, 500 * skewed_orders > orders AS escalate
FROM stg_orders
WHERE ordered_at IS NOT NULL
GROUP BY week_start
