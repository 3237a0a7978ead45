-- with: shipment_observations
WITH moves AS (
    SELECT shipment_id, lag(status) OVER in_time AS from_status, status AS to_status,
           (epoch_us(status_at) - epoch_us(lag(status_at) OVER in_time)) / 3.6e9 AS hours
    FROM shipment_observations
    WINDOW in_time AS (PARTITION BY shipment_id ORDER BY status_at, status)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT shipment_id) AS shipment_count,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
