-- uses: order_ledger
WITH classified AS (
    SELECT policy_name, currency, payment_amount, refund_amount,
           ifnull(arg_min(revenue_category, rule_order) FILTER (
               CASE rule_test WHEN 'no_payment' THEN payment_amount IS NULL
                              WHEN 'status_is' THEN order_status = rule_value
                              WHEN 'no_ship_date' THEN shipped_at IS NULL
                              WHEN 'no_delivery_date' THEN delivered_at IS NULL
                              WHEN 'no_shipping_dates' THEN coalesce(shipped_at, delivered_at) IS NULL END
           ), 'recognisable') AS revenue_category
    FROM (
        SELECT *, unnest((SELECT list(r) FROM recognition_rules r), recursive := true)
        FROM (SELECT *, row_number() OVER () AS line FROM order_ledger)
    )
    GROUP BY line, policy_name, currency, payment_amount, refund_amount
)
SELECT policy_name, currency, revenue_category, count(*) AS orders, ifnull(sum(payment_amount), 0) AS cash_collected,
       ifnull(sum(payment_amount - refund_amount) FILTER (revenue_category = 'recognisable'), 0) AS recognised
FROM classified
GROUP BY ALL
