SELECT *, count(*) OVER same_id AS stored_count, max(ingested_at) OVER same_id AS last_ingested_at
FROM events_raw
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_id ORDER BY ingested_at) = 1
