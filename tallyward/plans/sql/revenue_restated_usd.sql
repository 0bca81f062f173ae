-- uses: sales
WITH wanted AS (
    SELECT *, unnest(['transaction_date', 'month_end', 'hedged']) AS convention,
           unnest(['spot', 'spot', 'hedged']) AS rate_type,
           unnest([paid_at::DATE, last_day(paid_at), paid_at::DATE]) AS rate_day
    FROM sales
),
priced AS (
    SELECT *, if(currency = 'USD', 1, (
        SELECT arg_max(usd_rate, rate_date) FROM fx_rates fx
        WHERE fx.currency = wanted.currency AND fx.rate_type = wanted.rate_type AND fx.rate_date <= rate_day
    )) AS rate
    FROM wanted
)
SELECT convention, sale_month AS month, count(rate) AS converted_orders, count(*) - count(rate) AS unconverted_orders,
       round(ifnull(sum(recognised_revenue * rate), 0), 2) AS revenue_usd
FROM priced
GROUP BY ALL
