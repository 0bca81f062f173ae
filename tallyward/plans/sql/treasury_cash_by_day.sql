-- uses: payments_deduplicated, completed_refunds
SELECT *,
       if(cash_date IS NULL, NULL, sum(net_cash) OVER (PARTITION BY currency ORDER BY cash_date NULLS LAST))
           AS running_cash
FROM (
    SELECT cash_date, currency, ifnull(sum(payment_amount), 0) AS collected, ifnull(sum(gateway_fee), 0) AS fees,
           ifnull(sum(refund_amount), 0) AS refunded, collected - fees - refunded AS net_cash
    FROM (
        SELECT processed_at::DATE AS cash_date, currency, payment_amount, gateway_fee FROM payments_deduplicated
        UNION ALL BY NAME SELECT refunded_at::DATE AS cash_date, currency, refund_amount FROM completed_refunds
    )
    GROUP BY cash_date, currency
)
