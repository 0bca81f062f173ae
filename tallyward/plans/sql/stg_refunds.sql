SELECT * REPLACE (upper(currency) AS currency, lower(refund_reason) AS refund_reason,
                  lower(refund_status) AS refund_status)
         RENAME (processed_at AS refunded_at)
FROM raw_refunds
