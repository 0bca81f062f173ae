-- uses: payments_deduplicated
SELECT * FROM payments_deduplicated WHERE order_id IS NOT NULL
