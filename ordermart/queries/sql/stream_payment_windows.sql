-- with: readings
WITH attempts AS (
    SELECT DISTINCT payment_id, attempted_at, status, payment_method, unnest([0, 1, 2, 3]) AS steps_back
    FROM readings
    WHERE shape = 'payment' AND payment_id IS NOT NULL AND attempted_at IS NOT NULL
)
SELECT to_timestamp(900 * (floor(epoch(attempted_at) / 900) - steps_back)) AS window_start,
       payment_method, count(*) AS attempt_count,
       count(*) FILTER (status = 'success') AS success_count,
       count(*) FILTER (status = 'failed') AS failed_count, failed_count / attempt_count AS failure_rate
FROM attempts
GROUP BY window_start, payment_method
