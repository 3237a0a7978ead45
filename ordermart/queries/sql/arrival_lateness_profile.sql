-- with: first_writes as logged_events, parsed_events, readings
WITH lags AS (
    SELECT readings.vendor,
           floor((epoch_us(readings.ingested_at) - epoch_us(event_at)) / 1000000)::BIGINT AS lag
    FROM readings JOIN parsed_events USING (row_no)
    WHERE entity = 'envelope' AND NOT starts_with(coalesce(event_type, ''), 'historical_')
)
SELECT vendor, count(*) AS event_count, count(*) - count(lag) AS untimed_count,
       count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 86400) AS late_count,
       list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag_seconds,
       list(lag ORDER BY lag)[(95 * count(lag) + 99) // 100] AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM lags
GROUP BY ALL
