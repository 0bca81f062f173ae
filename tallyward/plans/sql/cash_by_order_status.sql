-- uses: cash_still_held
SELECT order_status, orders AS orders_charged, charged AS cash_collected FROM cash_still_held
