-- uses: sales
SELECT currency, sale_month, sum(payment_amount) AS gross_revenue FROM sales WHERE paid_at IS NOT NULL GROUP BY ALL
