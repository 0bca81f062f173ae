-- uses: succeeded_payments, payments_deduplicated, order_revenue
SELECT currency, gateway_total, settled - gateway_total AS duplicate_webhooks,
       ifnull(-sum(payment_amount) FILTER (revenue_category = 'cancelled_but_charged'), 0) AS cancelled_but_charged,
       ifnull(-sum(payment_amount) FILTER (revenue_category = 'placed_but_charged'), 0) AS placed_but_charged,
       ifnull(-sum(payment_amount) FILTER (revenue_category = 'charged_not_shipped'), 0) AS no_shipping_evidence,
       ifnull(-sum(refund_amount) FILTER (revenue_category = 'recognisable'), 0) AS refunds,
       sum(recognised_revenue) AS defensible_revenue,
       gateway_total - defensible_revenue AS overstatement
FROM order_revenue
JOIN (
    SELECT currency, sum(payment_amount) AS settled,
           (SELECT sum(p.payment_amount) FROM succeeded_payments p WHERE p.currency = kept.currency) AS gateway_total
    FROM payments_deduplicated kept
    GROUP BY currency
) USING (currency)
GROUP BY currency, gateway_total, settled
