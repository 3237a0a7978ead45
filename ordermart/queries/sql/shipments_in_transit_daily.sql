-- with: current_shipments
WITH trips AS (
    SELECT carrier, (dispatched_at AT TIME ZONE 'UTC')::DATE AS sent_on,
           (delivered_at AT TIME ZONE 'UTC')::DATE AS came_on
    FROM current_shipments
    WHERE dispatched_at IS NOT NULL AND coalesce(delivered_at >= dispatched_at, true)
      AND status IS DISTINCT FROM 'failed'
), daily AS (
    SELECT *, unnest((SELECT generate_series(min(sent_on), max(sent_on), INTERVAL 1 DAY) FROM trips))::DATE
               AS backlog_date
    FROM trips
)
SELECT carrier, backlog_date, count(*) FILTER (sent_on = backlog_date) AS dispatched_count,
       count(*) FILTER (came_on = backlog_date) AS delivered_count,
       count(*) FILTER (sent_on <= backlog_date AND coalesce(came_on > backlog_date, true)) AS open_count,
       count(*) FILTER (sent_on + 7 <= backlog_date AND coalesce(came_on > backlog_date, true))
           AS overdue_count
FROM daily
GROUP BY ALL
