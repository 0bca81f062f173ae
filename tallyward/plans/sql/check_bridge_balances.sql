-- uses: revenue_bridge
SELECT ifnull(sum(amount) FILTER (step <= 6), 0) AS sum_of_steps, sum(amount) FILTER (step = 7) AS stated_total
FROM revenue_bridge
HAVING abs(sum_of_steps - stated_total) > 0.01
