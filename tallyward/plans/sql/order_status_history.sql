-- uses: order_versions
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT order_id, order_status, status_updated_at AS valid_from
    FROM (
        SELECT DISTINCT ON (order_id, status_updated_at) *
        FROM order_versions
        WHERE status_updated_at IS NOT NULL
        ORDER BY order_id, status_updated_at, change_id DESC NULLS LAST
    )
    WINDOW in_time AS (PARTITION BY order_id ORDER BY status_updated_at)
    QUALIFY row_number() OVER in_time = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_time
)
