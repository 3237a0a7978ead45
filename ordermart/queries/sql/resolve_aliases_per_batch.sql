-- with: parsed_events, core_payment_keys
WITH probes AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, field AS field_name, row_no,
           source_key, priority, json_type(doc, '$.' || source_key) AS sent_type
    FROM parsed_events JOIN core_payment_keys ON contains(lower(event_type), entity)
), chosen AS (
    SELECT *, arg_min(source_key, priority) FILTER (sent_type IS NOT NULL)
                  OVER (PARTITION BY ingest_date, field_name) AS chosen_key
    FROM probes
)
SELECT ingest_date, field_name, chosen_key, count(DISTINCT row_no) AS event_count,
       count(*) FILTER (source_key = chosen_key AND sent_type <> 'NULL') AS resolved_count,
       count(DISTINCT row_no) FILTER (sent_type <> 'NULL') - resolved_count AS hidden_count
FROM chosen
GROUP BY ingest_date, field_name, chosen_key
