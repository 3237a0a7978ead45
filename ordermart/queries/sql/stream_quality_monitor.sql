-- with: judged_lines, feed_events as logged_events, readings
SELECT feed_date, count(*) AS line_count, count(*) FILTER (verdict <> 'accepted') AS rejected_count,
       coalesce(max(anomalies), 0) AS anomalous_count,
       (rejected_count + anomalous_count) / line_count AS anomaly_rate,
       20 * (rejected_count + anomalous_count) > line_count AS alert
FROM judged_lines
LEFT JOIN (
    SELECT ingest_date AS feed_date, count(DISTINCT row_no) AS anomalies
    FROM readings
    WHERE element_no = 0 AND entity <> 'envelope' AND anomalous
    GROUP BY ALL
) USING (feed_date)
WHERE verdict <> 'blank'
GROUP BY feed_date
