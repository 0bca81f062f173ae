-- uses: feed_times, feed_limits
SELECT source, max(loaded_at) AS max_loaded_at,
       (epoch_us(TIMESTAMP '2025-01-04 18:00:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours <= warn_hours THEN 'pass' WHEN age_hours <= error_hours THEN 'warn' ELSE 'error' END
           AS status
FROM feed_limits
LEFT JOIN feed_times USING (source)
GROUP BY source, warn_hours, error_hours
