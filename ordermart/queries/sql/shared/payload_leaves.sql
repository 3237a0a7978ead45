-- with: parsed_events
WITH RECURSIVE nodes AS (
    SELECT DISTINCT event_id, ingested_at, vendor, event_type, NULL::VARCHAR AS key_path,
           doc::JSON AS node
    FROM parsed_events
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT event_id, ingested_at, vendor, event_type, concat_ws('.', key_path, unnest(json_keys(node))),
           unnest(node -> '$.*')
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                               WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
                               ELSE 'number' END AS value_kind
FROM nodes
WHERE json_type(node) <> 'OBJECT'
