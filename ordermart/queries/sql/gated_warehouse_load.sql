-- with: readings, record_versions
WITH batches AS (
    SELECT entity, ingest_date, count(*) AS event_count,
           count(*) FILTER (anomalous) AS anomalous_count,
           20 * anomalous_count > event_count AS halted
    FROM readings
    WHERE element_no = 0 AND entity <> 'envelope'
    GROUP BY entity, ingest_date
), winners AS (
    SELECT entity, ingest_date, record_id
    FROM record_versions JOIN batches USING (entity, ingest_date)
    WHERE NOT halted
    QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY event_no DESC) = 1
)
SELECT batches.*, count(record_id) AS loaded_count
FROM batches LEFT JOIN winners USING (entity, ingest_date)
GROUP BY ALL
