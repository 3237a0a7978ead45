-- with: parsed_events, payload_leaves
WITH senders AS (
    SELECT vendor AS sender, event_type AS sent_type,
           count(DISTINCT (event_id, ingested_at)) AS used_rows, min(ingested_at) AS since
    FROM parsed_events
    WHERE doc IS NOT NULL
    GROUP BY ALL
)
SELECT vendor, event_type, key_path, count(DISTINCT (event_id, ingested_at)) AS event_count,
       event_count / min(used_rows) AS event_share,
       string_agg(DISTINCT value_kind, ',' ORDER BY value_kind) AS value_kinds,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       first_seen > min(since) + INTERVAL 168 HOUR AS is_new
FROM payload_leaves
JOIN senders ON sender IS NOT DISTINCT FROM vendor AND sent_type IS NOT DISTINCT FROM event_type
GROUP BY vendor, event_type, key_path
