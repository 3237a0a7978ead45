-- with: readings
SELECT creation.order_id, creation.created_at, payment.payment_id, payment.attempted_at AS paid_at,
       payment.payment_id IS NULL AS is_unpaid
FROM (SELECT DISTINCT order_id, created_at FROM readings) AS creation
LEFT JOIN (FROM readings WHERE shape = 'payment' AND status = 'success' AND payment_id IS NOT NULL)
    AS payment
    ON payment.order_id = creation.order_id
   AND payment.attempted_at BETWEEN creation.created_at AND creation.created_at + INTERVAL 24 HOUR
WHERE creation.order_id IS NOT NULL AND creation.created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY creation.order_id, creation.created_at ORDER BY paid_at, payment.payment_id) = 1
