-- uses: order_revenue, refresh_order_revenue
WITH chosen AS (SELECT * FROM recognition_rules WHERE policy_name = 'confirmed_deferred'),
judged AS (
    SELECT *, payment_amount - refund_amount AS net, 'recognisable' = coalesce(
        (SELECT arg_min(chosen.revenue_category, rule_order) FROM chosen
         WHERE CASE rule_test WHEN 'status_is' THEN order_status = rule_value
                              WHEN 'no_ship_date' THEN shipped_at IS NULL
                              WHEN 'no_delivery_date' THEN delivered_at IS NULL
                              WHEN 'no_shipping_dates' THEN coalesce(shipped_at, delivered_at) IS NULL END),
        (SELECT any_value('recognisable') FROM chosen),
        states.revenue_category
    ) AS counts
    FROM (SELECT *, false AS is_after FROM order_revenue UNION ALL SELECT *, true FROM refresh_order_revenue) states
    WHERE payment_amount IS NOT NULL
)
SELECT currency, date_trunc('month', paid_at)::DATE AS month,
       sum(if(NOT is_after AND revenue_category = 'recognisable', net, 0)) AS net_before,
       sum(if(NOT is_after AND counts, net, 0)) - net_before AS policy_effect,
       sum(if(counts, if(is_after, net, -net), 0)) AS late_data_effect,
       sum(if(is_after AND counts, net, 0)) AS net_after,
       sum(if(is_after AND NOT counts, payment_amount, 0)) AS withheld_after
FROM judged
GROUP BY currency, month
