WITH counts AS (
    SELECT vendor_id, (created_at AT TIME ZONE 'UTC')::DATE AS order_date, count(*) AS placed
    FROM fact_orders
    WHERE vendor_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT vendor_id, unnest(generate_series(
               min(order_date), (SELECT max(order_date) FROM counts), INTERVAL 1 DAY))::DATE AS order_date
    FROM counts
    GROUP BY vendor_id
), series AS (
    SELECT vendor_id, order_date, coalesce(placed, 0) AS order_count,
           (sum(order_count) OVER in_time)::BIGINT AS running_count,
           (sum(order_count) OVER (in_time ROWS 6 PRECEDING))::BIGINT AS count_7d,
           CASE WHEN row_number() OVER in_time > 28 THEN
               list(order_count) OVER (in_time ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS earlier
    FROM days LEFT JOIN counts USING (vendor_id, order_date)
    WINDOW in_time AS (PARTITION BY vendor_id ORDER BY order_date)
)
SELECT * EXCLUDE (earlier), list_avg(earlier) AS baseline_mean,
       list_stddev_pop(earlier) AS baseline_stddev,
       coalesce(abs(order_count - baseline_mean) > greatest(3 * baseline_stddev, 5) + 1e-9, false)
           AS is_unusual
FROM series
