WITH parsed AS (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS sent
    FROM payment_webhooks
),
validated AS (
    SELECT *,
           CASE WHEN payment_id IS NULL THEN 'no_payment_id'
                WHEN sent IS NULL THEN 'malformed'
                WHEN list_bool_or([NOT regexp_full_match(text, '-?[0-9]{1,16}\.[0-9]{2}')
                                   FOR text IN [sent ->> 'amount', sent ->> 'gateway_fee']]) THEN 'bad_value'
                WHEN list_bool_or([text LIKE '0000%'
                                   OR text IS DISTINCT FROM strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                                   FOR text IN [sent ->> 'attempted_at', sent ->> 'processed_at']]) THEN 'bad_value'
                ELSE 'accepted' END AS verdict,
           if(verdict = 'accepted', sent, NULL) AS content
    FROM parsed
)
SELECT delivery_id, verdict, payment_id, order_id,
       lower(content ->> 'payment_status') AS payment_status,
       (content ->> 'amount')::DECIMAL(18, 2) AS payment_amount,
       upper(content ->> 'currency') AS currency,
       lower(content ->> 'payment_method') AS payment_method,
       (content ->> 'gateway_fee')::DECIMAL(18, 2) AS gateway_fee,
       (content ->> 'attempted_at')::TIMESTAMP AS attempted_at,
       (content ->> 'processed_at')::TIMESTAMP AS processed_at,
       content ->> 'issuer_region' AS issuer_region
FROM validated
