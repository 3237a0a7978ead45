-- with: judged_lines
-- Every accepted feed line as an event, stamped with its feed date.
SELECT event_id, event_type, event_time, vendor, payload,
       feed_date::TIMESTAMP AT TIME ZONE 'UTC' AS ingested_at
FROM judged_lines
WHERE verdict = 'accepted'
