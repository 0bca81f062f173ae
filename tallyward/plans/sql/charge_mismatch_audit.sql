-- uses: order_cash
SELECT order_id, payment_id,
       CASE WHEN order_amount IS NULL OR payment_amount IS NULL OR currency IS NULL OR payment_currency IS NULL
                THEN 'incomplete'
            WHEN currency <> payment_currency THEN 'currency'
            WHEN payment_amount > order_amount THEN 'overcharged'
            WHEN payment_amount < order_amount THEN 'undercharged' END AS mismatch,
       order_amount, currency AS order_currency, payment_amount, payment_currency,
       if(mismatch IN ('overcharged', 'undercharged'), payment_amount - order_amount::DECIMAL(28, 2), NULL)
           AS difference
FROM order_cash
WHERE payment_id IS NOT NULL AND mismatch IS NOT NULL
