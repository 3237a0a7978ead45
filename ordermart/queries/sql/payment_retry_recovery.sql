-- with: current_payments
WITH failures AS (
    SELECT failure.vendor_id, failure.payment_method, retry.payment_method AS retry_method,
           (epoch_us(retry.attempted_at) - epoch_us(failure.attempted_at)) / 1e6 AS waited
    FROM current_payments AS failure
    LEFT JOIN current_payments AS retry
        ON retry.order_id = failure.order_id AND retry.status = 'success'
       AND retry.attempted_at > failure.attempted_at
       AND retry.attempted_at <= failure.attempted_at + INTERVAL 24 HOUR
    WHERE failure.status = 'failed' AND failure.order_id IS NOT NULL
      AND failure.attempted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY failure.payment_id ORDER BY retry.attempted_at, retry.payment_id) = 1
)
SELECT vendor_id, payment_method, count(*) AS failed_count, count(waited) AS recovered_count,
       count(*) FILTER (retry_method <> payment_method) AS switched_count,
       recovered_count / failed_count AS recovery_rate, avg(waited) AS mean_recovery_seconds
FROM failures
GROUP BY vendor_id, payment_method
