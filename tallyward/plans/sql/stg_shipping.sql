SELECT * RENAME (status AS shipment_status)
FROM (SELECT * REPLACE (lower(carrier) AS carrier, lower(status) AS status) FROM raw_shipping)
