-- with: readings
SELECT entity, vendor, count(*) AS event_count, count(*) FILTER (NOT is_object) AS bad_payload,
       count(*) FILTER (missing_key) AS missing_key, count(*) FILTER (bad_time) AS bad_time,
       count(*) FILTER (bad_amount) AS bad_amount, count(*) FILTER (anomalous) AS anomalous_count,
       anomalous_count / event_count AS anomaly_rate
FROM readings
WHERE element_no = 0 AND entity <> 'envelope'
GROUP BY entity, vendor
