-- uses: stg_orders, payments_deduplicated, completed_refunds
SELECT o.*, kept.payment_id, kept.payment_amount, kept.currency AS payment_currency, kept.gateway_fee,
       kept.processed_at AS paid_at, returned.*
FROM stg_orders o
LEFT JOIN payments_deduplicated kept USING (order_id)
JOIN LATERAL (
    SELECT ifnull(sum(r.refund_amount), 0) AS refund_amount, min(r.refunded_at) AS refunded_at
    FROM completed_refunds r
    WHERE r.order_id = o.order_id
) returned ON true
