-- uses: order_revenue, sales
SELECT ifnull(sum(gateway_fee), 0) AS fees_recognised,
       round((100 * fees_recognised / nullif(sum(recognised_revenue), 0))::DECIMAL(38, 10), 1) AS fee_pct,
       (SELECT ifnull(sum(gateway_fee), 0) FROM order_revenue) - fees_recognised AS fees_sunk,
       round(0.029 * ifnull(sum(refund_amount), 0), 2) AS est_fees_on_refunds
FROM sales
