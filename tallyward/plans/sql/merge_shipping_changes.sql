SELECT shipment_id, arg_max(order_id, rank) AS order_id, lower(arg_max(carrier, rank)) AS carrier,
       arg_max(shipping_cost, rank) AS shipping_cost, lower(arg_max(status, rank)) AS shipment_status,
       arg_max(shipped_at, rank) AS shipped_at, arg_max(delivered_at, rank) AS delivered_at
FROM (
    SELECT *, rank() OVER (PARTITION BY shipment_id ORDER BY change_id NULLS FIRST) AS rank
    FROM (SELECT * FROM raw_shipping UNION ALL BY NAME SELECT * FROM raw_shipping_changes)
)
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
