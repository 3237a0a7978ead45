WITH parsed AS (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM feed_lines)
SELECT line_id, feed_date, line_text,
       CASE WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.event_id') = 'VARCHAR' AND (doc ->> 'event_id') <> ''
            THEN 'accepted'
            ELSE 'no_event_id' END AS verdict,
       doc ->> 'event_id' AS event_id, doc ->> 'event_type' AS event_type,
       doc ->> 'event_time' AS event_time, doc ->> 'vendor' AS vendor,
       nullif((doc -> 'payload')::VARCHAR, 'null') AS payload,
       doc ->> 'ingested_at' AS source_ingested_at
FROM parsed
