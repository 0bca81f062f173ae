SELECT *
FROM (VALUES ('raw_orders', 36, 48), ('raw_payments', 36, 48), ('raw_refunds', 36, 48), ('raw_shipping', 72, 96))
    AS limits (source, warn_hours, error_hours)
