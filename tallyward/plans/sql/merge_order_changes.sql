-- uses: order_versions
SELECT DISTINCT ON (order_id) *
FROM order_versions
ORDER BY order_id, status_updated_at DESC NULLS LAST, change_id DESC NULLS LAST
