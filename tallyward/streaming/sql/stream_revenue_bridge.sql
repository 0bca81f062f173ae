-- uses: revenue_bridge
SELECT * FROM revenue_bridge
