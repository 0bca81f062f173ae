-- uses: stg_refunds
SELECT * FROM stg_refunds WHERE refund_status = 'completed'
