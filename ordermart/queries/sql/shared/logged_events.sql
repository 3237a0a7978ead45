SELECT event_id, event_type, event_time, vendor, payload, ingested_at FROM events_raw
