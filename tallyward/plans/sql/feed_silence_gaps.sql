-- uses: feed_times, feed_limits
SELECT source, lag(loaded_at) OVER (PARTITION BY source ORDER BY loaded_at) AS gap_start, loaded_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
       if(gap_hours > error_hours, 'error', 'warn') AS status
FROM feed_times
JOIN feed_limits USING (source)
QUALIFY gap_hours > warn_hours
