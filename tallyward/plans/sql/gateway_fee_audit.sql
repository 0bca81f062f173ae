-- uses: payments_deduplicated
SELECT payment_method, currency, count(*) AS payments, count(*) - count(gateway_fee) AS missing_fees,
       count(*) FILTER (gateway_fee > expected) AS above_tariff,
       count(*) FILTER (gateway_fee < expected) AS below_tariff,
       ifnull(sum(gateway_fee), 0) AS fees_charged, sum(if(gateway_fee IS NULL, 0, expected)) AS fees_expected,
       fees_charged - fees_expected AS excess
FROM (SELECT *, round(payment_amount::DECIMAL(28, 2) * 0.029 + 0.30, 2) AS expected FROM payments_deduplicated)
WHERE payment_amount IS NOT NULL
GROUP BY payment_method, currency
