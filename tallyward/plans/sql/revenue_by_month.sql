-- uses: sales, sale_refunds
SELECT month,
       ifnull(sum(gross) FILTER (month IS NOT NULL), 0) AS gross_revenue,
       ifnull(sum(booked) FILTER (month IS NOT NULL), 0) AS refunds_as_booked,
       ifnull(sum(matched) FILTER (month IS NOT NULL), 0) AS refunds_matched_to_sale,
       gross_revenue - refunds_as_booked AS net_as_reported,
       gross_revenue - refunds_matched_to_sale AS net_matched,
       net_matched - net_as_reported AS distortion
FROM (
    SELECT sale_month AS month, payment_amount AS gross FROM sales
    UNION ALL BY NAME SELECT booked_month AS month, refund_amount AS booked FROM sale_refunds
    UNION ALL BY NAME SELECT sale_month AS month, refund_amount AS matched FROM sale_refunds
)
GROUP BY month
