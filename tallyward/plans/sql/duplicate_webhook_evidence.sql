-- uses: succeeded_payments, payments_deduplicated
SELECT DISTINCT p.payment_id, order_id, kept.payment_id AS kept_payment_id, p.payment_amount, p.currency,
       p.gateway_fee, (epoch_us(p.processed_at) - epoch_us(kept.processed_at)) // 1000000 AS lag_seconds,
       p.payment_amount IS NOT DISTINCT FROM kept.payment_amount
           AND p.currency IS NOT DISTINCT FROM kept.currency AS same_charge
FROM succeeded_payments p
JOIN payments_deduplicated kept USING (order_id)
WHERE p.payment_id <> kept.payment_id
