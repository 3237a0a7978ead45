-- with: current_payments
SELECT payment_id, order_id, amount, currency, attempted_at,
       lag(payment_id) OVER in_time AS previous_payment_id,
       (epoch_us(attempted_at) - epoch_us(lag(attempted_at) OVER in_time)) // 1000000 AS gap_seconds
FROM current_payments
WHERE status = 'success' AND amount > 0 AND NOT isnan(amount) AND order_id IS NOT NULL
  AND currency IS NOT NULL AND attempted_at IS NOT NULL
WINDOW in_time AS (PARTITION BY order_id, currency, amount ORDER BY attempted_at, payment_id)
QUALIFY attempted_at <= lag(attempted_at) OVER in_time + INTERVAL 600 SECOND
