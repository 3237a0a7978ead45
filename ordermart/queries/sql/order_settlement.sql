-- with: current_payments, current_refunds
WITH movements AS (
    SELECT order_id, true AS is_payment, if(isnan(amount), NULL, amount)::DECIMAL(27, 6) AS amount,
           currency AS moved_in
    FROM current_payments
    WHERE status = 'success'
    UNION ALL
    SELECT order_id, false, if(isnan(amount), NULL, amount)::DECIMAL(27, 6), currency FROM current_refunds
), totals AS (
    SELECT order_id, currency, gross_amount,
           round(coalesce(sum(amount) FILTER (is_payment AND moved_in = currency), 0), 2) AS paid,
           round(coalesce(sum(amount) FILTER (NOT is_payment AND moved_in = currency), 0), 2) AS refunded,
           count(is_payment) - count(amount) FILTER (moved_in = currency) AS skipped_count,
           round(if(isnan(gross_amount), NULL, gross_amount)::DECIMAL(27, 6), 2) AS due
    FROM fact_orders LEFT JOIN movements USING (order_id)
    GROUP BY ALL
)
SELECT order_id, currency, gross_amount, paid::DOUBLE AS paid_amount,
       refunded::DOUBLE AS refunded_amount, skipped_count,
       CASE WHEN due IS NULL OR currency IS NULL OR skipped_count > 0 THEN 'unknown'
            WHEN refunded > paid THEN 'over_refunded'
            WHEN paid = due THEN 'settled'
            WHEN paid = 0 THEN 'unpaid'
            WHEN paid < due THEN 'underpaid'
            ELSE 'overpaid' END AS settlement
FROM totals
