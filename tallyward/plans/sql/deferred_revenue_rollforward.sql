-- uses: order_revenue
WITH sold AS (
    SELECT s.currency, payment_amount, date_trunc('month', paid_at)::DATE AS sale_month,
           bool_and(revenue_category = 'charged_not_shipped') AS unshipped,
           coalesce(min(delivered_at), min(status_updated_at) FILTER (
               s.order_status = 'completed' AND revenue_category = 'recognisable')) AS fulfilled_at,
           if(fulfilled_at < paid_at, sale_month, date_trunc('month', fulfilled_at)::DATE) AS release_month
    FROM order_revenue s
    JOIN stg_orders USING (order_id)
    WHERE paid_at IS NOT NULL AND revenue_category IN ('recognisable', 'charged_not_shipped')
    GROUP BY order_id, s.currency, payment_amount, paid_at
),
months AS (
    SELECT currency, unnest(generate_series(
        min(sale_month), max(greatest(sale_month, release_month)), INTERVAL 1 MONTH))::DATE AS month
    FROM sold
    GROUP BY currency
)
SELECT sold.currency, month,
       sum(if(sale_month < month AND ifnull(release_month >= month, true), payment_amount, 0)) AS opening,
       sum(if(sale_month = month, payment_amount, 0)) AS paid,
       sum(if(release_month = month, payment_amount, 0)) AS delivered,
       opening + paid - delivered AS closing,
       sum(if(sale_month <= month AND unshipped, payment_amount, 0)) AS closing_unshipped
FROM months
JOIN (
    SELECT currency, sale_month, release_month, unshipped, sum(payment_amount) AS payment_amount FROM sold GROUP BY ALL
) sold ON sold.currency IS NOT DISTINCT FROM months.currency
GROUP BY sold.currency, month
