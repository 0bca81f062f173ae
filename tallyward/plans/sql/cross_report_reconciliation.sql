-- uses: dedup_row_reconciliation, duplicate_payment_audit, revenue_category_summary, revenue_bridge
-- uses: revenue_bridge_by_currency, revenue_by_month, payment_attempts
SELECT invariant, ifnull(one, 0)::DECIMAL(28, 2) AS lhs, ifnull(other, 0)::DECIMAL(28, 2) AS rhs, lhs = rhs AS holds
FROM (
    SELECT 'dedup_rows', (SELECT before_dedup - after_dedup FROM dedup_row_reconciliation),
           (SELECT duplicate_rows FROM duplicate_payment_audit)
    UNION ALL
    SELECT 'cash_conserved', (SELECT sum(cash_collected) FROM revenue_category_summary),
           (SELECT sum(payment_amount) FROM payments_deduplicated)
    UNION ALL
    SELECT 'currency_total', (SELECT sum(defensible_revenue) FROM revenue_bridge_by_currency),
           (SELECT amount FROM revenue_bridge WHERE step = 7)
    UNION ALL
    SELECT 'distortion_zero', (SELECT sum(distortion) FROM revenue_by_month), 0
    UNION ALL
    SELECT 'never_charged',
           (SELECT sum(orders)::BIGINT FROM payment_attempts
            WHERE attempt_outcome IN ('no_payment_attempted', 'all_attempts_failed')),
           (SELECT count(*) FROM order_revenue WHERE revenue_category = 'never_charged')
) AS sides (invariant, one, other)
