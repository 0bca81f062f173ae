-- uses: merge_order_changes, merged_settlements, stg_refunds
WITH disputes AS (
    SELECT DISTINCT dispute_id, order_id, c.amount, lower(outcome) AS outcome
    FROM chargebacks c
    JOIN merge_payment_webhooks USING (payment_id)
),
balances AS (
    SELECT o.order_id, customer_id, payment_id, s.currency, payment_amount,
           (SELECT ifnull(sum(refund_amount), 0) FROM (SELECT DISTINCT * FROM stg_refunds) r
            WHERE r.order_id = o.order_id AND refund_status IN ('completed', 'pending')) AS refunded,
           (SELECT ifnull(sum(amount), 0) FROM disputes d
            WHERE d.order_id = o.order_id AND outcome = 'lost') AS charged_back
    FROM merge_order_changes o
    JOIN merged_settlements s USING (order_id)
    WHERE payment_amount > 0
      AND (order_status = 'cancelled' OR order_status = 'placed' AND ordered_at < TIMESTAMP '2025-02-27')
)
SELECT *, greatest(payment_amount - refunded - charged_back, 0) AS amount_due,
       CASE WHEN amount_due = 0 THEN 'settled'
            WHEN order_id IN (SELECT order_id FROM disputes WHERE ifnull(outcome, '') NOT IN ('won', 'lost'))
                THEN 'hold'
            ELSE 'refund' END AS action
FROM balances
