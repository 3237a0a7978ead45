SELECT event_type, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS event_count,
       count(DISTINCT event_id) AS distinct_events,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM events_raw
GROUP BY ALL
