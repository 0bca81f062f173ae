-- uses: completed_refunds, payments_deduplicated
WITH compared AS (
    SELECT r.*, kept.payment_amount, kept.currency AS payment_currency, kept.processed_at,
           sum(ifnull(refund_amount, 0)) OVER (PARTITION BY order_id ORDER BY refunded_at NULLS LAST, refund_id)
               AS so_far
    FROM (SELECT DISTINCT * FROM completed_refunds) r
    LEFT JOIN payments_deduplicated kept USING (order_id)
)
SELECT *
FROM (
    SELECT refund_id,
           unnest(if(payment_amount IS NULL, ['no_settlement'], [
               if(currency <> payment_currency, 'currency', NULL),
               if(refunded_at < processed_at, 'before_payment', NULL),
               if(so_far > payment_amount, 'exceeds_payment', NULL)
           ])) AS issue,
           order_id, refund_amount
    FROM compared
)
WHERE issue IS NOT NULL
