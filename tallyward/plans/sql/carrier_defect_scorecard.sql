-- uses: stg_shipping, stg_orders
SELECT carrier, date_trunc('month', ordered_at)::DATE AS order_month, count(*) AS shipments,
       count(delivered_at) FILTER (shipped_at IS NULL) AS delivered_without_ship_date,
       count(*) FILTER (coalesce(shipped_at, delivered_at) IS NULL) AS no_dates,
       count(*) FILTER (delivered_at < shipped_at) AS delivered_before_shipped,
       (delivered_without_ship_date + no_dates + delivered_before_shipped) / shipments AS defect_rate
FROM stg_shipping
LEFT JOIN stg_orders USING (order_id)
GROUP BY carrier, order_month
