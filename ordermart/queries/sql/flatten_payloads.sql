-- with: payload_leaves
SELECT event_id, ingested_at, key_path, value_kind,
       CASE WHEN value_kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN value_kind = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN value_kind = 'array' THEN json_array_length(node)::INT END AS array_length
FROM payload_leaves
