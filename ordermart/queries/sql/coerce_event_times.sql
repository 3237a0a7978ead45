-- with: parsed_events, readings
SELECT DISTINCT readings.event_id, readings.ingested_at, event_time, event_at,
       CASE WHEN coalesce(event_time, '') = '' THEN 'missing'
            WHEN event_at IS NULL THEN 'unreadable'
            WHEN regexp_full_match(event_time, '\d+') THEN 'epoch'
            WHEN NOT contains(event_time, ':') THEN 'date'
            WHEN regexp_matches(event_time, ':.*[Z+-]') THEN 'zoned'
            ELSE 'local' END AS time_form
FROM readings JOIN parsed_events USING (row_no)
