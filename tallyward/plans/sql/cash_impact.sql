-- uses: order_revenue, order_attempts
SELECT ifnull(sum(payment_amount - refund_amount), 0) AS unreturned_cash, ifnull(sum(gateway_fee), 0) AS sunk_fees,
       (SELECT ifnull(sum(order_amount), 0) FROM order_attempts WHERE attempt_outcome = 'all_attempts_failed')
           AS uncollected_demand
FROM order_revenue
WHERE revenue_category IN ('cancelled_but_charged', 'placed_but_charged')
