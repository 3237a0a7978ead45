-- with: current_refunds, current_payments
WITH candidates AS (
    SELECT refund_id, 'stated' AS kind, payment_id, attempted_at
    FROM current_refunds JOIN current_payments USING (payment_id)
    UNION ALL
    SELECT refund_id, 'inferred', current_payments.payment_id, attempted_at
    FROM current_refunds JOIN current_payments USING (order_id)
    WHERE status = 'success' AND attempted_at <= refunded_at
)
SELECT refund_id, order_id, refunded_at, coalesce(kind, 'none') AS match_kind,
       candidates.payment_id AS matched_payment_id, attempted_at AS matched_attempted_at
FROM current_refunds LEFT JOIN candidates USING (refund_id)
QUALIFY row_number() OVER (
    PARTITION BY refund_id ORDER BY kind DESC, attempted_at DESC, candidates.payment_id DESC) = 1
