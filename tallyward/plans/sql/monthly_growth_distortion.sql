-- uses: revenue_by_month
SELECT cur.month,
       (cur.net_as_reported - prev.net_as_reported) / nullif(abs(prev.net_as_reported), 0) AS reported_growth,
       (cur.net_matched - prev.net_matched) / nullif(abs(prev.net_matched), 0) AS matched_growth,
       reported_growth * matched_growth < 0 AS direction_differs,
       sum(cur.distortion) OVER (PARTITION BY year(cur.month) ORDER BY cur.month) AS distortion_ytd
FROM revenue_by_month cur
LEFT JOIN revenue_by_month prev ON prev.month + INTERVAL 1 MONTH = cur.month
WHERE cur.month IS NOT NULL
