-- uses: sales
SELECT currency, count(*) AS orders, sum(payment_amount - refund_amount) AS recognised
FROM sales
WHERE payment_amount > refund_amount
GROUP BY ALL
