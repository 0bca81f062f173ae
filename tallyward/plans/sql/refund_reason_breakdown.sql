-- uses: completed_refunds, stg_orders
SELECT *, round((100 * refunded / nullif(sum(refunded) OVER all_reasons, 0))::DECIMAL(38, 10), 1) AS share_pct
FROM (
    SELECT o.order_id IS NOT NULL AS order_known, order_status, r.currency,
           CASE WHEN ifnull(trim(refund_reason, ' '), '') = '' THEN 'not_given'
                WHEN regexp_matches(trim(refund_reason, ' '), '[\x09-\x0D\pZ]') THEN 'free_text'
                ELSE trim(refund_reason, ' ') END AS reason,
           count(*) AS refunds, ifnull(sum(refund_amount), 0) AS refunded
    FROM completed_refunds r
    LEFT JOIN stg_orders o ON o.order_id = r.order_id
    GROUP BY ALL
)
WINDOW all_reasons AS (PARTITION BY order_known, order_status, currency)
