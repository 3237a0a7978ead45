FROM events_raw QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
