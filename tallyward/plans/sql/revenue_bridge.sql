-- uses: succeeded_payments, payments_deduplicated, order_revenue
WITH postings (step, amount) AS (
    SELECT unnest([1, 2]), unnest([payment_amount, -payment_amount]) FROM succeeded_payments
    UNION ALL
    SELECT unnest(range(3, 11)),
           unnest([
               if(revenue_category = 'cancelled_but_charged', -payment_amount, 0),
               if(revenue_category = 'placed_but_charged', -payment_amount, 0),
               if(revenue_category = 'charged_not_shipped', -payment_amount, 0),
               if(is_sale, -refund_amount, 0),
               recognised_revenue,
               if(is_sale, -fee, 0),
               if(is_sale, recognised_revenue - fee, 0),
               if(is_sale, 0, -fee)
           ])
    FROM (SELECT *, revenue_category = 'recognisable' AS is_sale, ifnull(gateway_fee, 0) AS fee FROM order_revenue)
),
-- The report's line labels, in the order of their steps.
labels (step, line_item) AS (
    VALUES (1, 'Gateway total: all successful payments'),
           (2, 'Less: duplicate payment webhooks'),
           (3, 'Less: cancelled orders that were charged'),
           (4, 'Less: placed orders that were charged'),
           (5, 'Less: charged, no shipping evidence'),
           (6, 'Less: refunds on recognised orders'),
           (7, 'Defensible revenue (mixed currency)'),
           (8, 'Less: payment processing fees on recognised revenue'),
           (9, 'Revenue net of payment processing costs'),
           (10, 'Memo: fees paid on revenue that was not recognised (sunk)')
)
SELECT step, line_item,
       sum(amount) + if(step = 2, (SELECT sum(payment_amount) FROM payments_deduplicated), 0) AS amount
FROM labels
LEFT JOIN postings USING (step)
GROUP BY step, line_item
