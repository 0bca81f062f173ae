-- uses: check_timestamp_order
SELECT * FROM check_timestamp_order ORDER BY hours_difference, order_id LIMIT 20
