-- with: current_shipments
WITH trips AS (
    SELECT *, CASE WHEN delivered_at >= dispatched_at
                   THEN (epoch_us(delivered_at) - epoch_us(dispatched_at)) / 3.6e9 END AS hours
    FROM current_shipments
    WHERE dispatched_at IS NOT NULL
)
SELECT carrier, date_trunc('month', dispatched_at AT TIME ZONE 'UTC')::DATE AS dispatch_month,
       count(*) AS shipment_count, count(hours) AS delivered_count,
       count(*) FILTER (delivered_at < dispatched_at) AS inverted_count, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(count(hours) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(hours) + 9) // 10] AS p90_hours
FROM trips
GROUP BY ALL
