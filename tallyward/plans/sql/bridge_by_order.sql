-- uses: order_revenue
SELECT kept.order_id, gateway_total, ifnull(kept.payment_amount, 0) - gateway_total AS duplicate_webhooks,
       ifnull(-sum(line.payment_amount) FILTER (revenue_category <> 'recognisable'), 0) AS not_recognised,
       ifnull(-sum(refund_amount) FILTER (revenue_category = 'recognisable'), 0) AS refunds,
       ifnull(sum(recognised_revenue), 0) AS defensible_revenue,
       gateway_total + duplicate_webhooks + not_recognised + refunds - defensible_revenue AS unexplained,
       CASE count(line.order_id) WHEN 0 THEN 'no_order' WHEN 1 THEN NULL ELSE 'several_shipments' END AS cause
FROM payments_deduplicated kept
JOIN (SELECT order_id, ifnull(sum(payment_amount), 0) AS gateway_total FROM succeeded_payments GROUP BY ALL) logged
    ON logged.order_id IS NOT DISTINCT FROM kept.order_id
LEFT JOIN order_revenue line ON line.order_id = kept.order_id
GROUP BY kept.order_id, kept.payment_amount, gateway_total
