WITH units AS (
    SELECT *, epoch_ns(TIMESTAMP '2000-01-01') // nanos AS lowest, epoch_ns(TIMESTAMP '2100-01-01') // nanos AS too_high
    FROM (VALUES ('s', 1000000000), ('ms', 1000000), ('us', 1000), ('ns', 1)) AS units (unit, nanos)
)
SELECT DISTINCT order_id,
       make_timestamp(created_epoch * created.nanos // 1000) AS created_at, created.unit AS created_unit,
       make_timestamp(updated_epoch * updated.nanos // 1000) AS updated_at, updated.unit AS updated_unit,
       created_epoch IS NOT NULL AND created_unit IS NULL OR updated_epoch IS NOT NULL AND updated_unit IS NULL
           AS quarantined
FROM raw_order_backfill
LEFT JOIN units created ON created_epoch >= created.lowest AND created_epoch < created.too_high
LEFT JOIN units updated ON updated_epoch >= updated.lowest AND updated_epoch < updated.too_high
