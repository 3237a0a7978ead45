SELECT entity, events_raw.*
FROM events_raw
JOIN (VALUES ('order', TIMESTAMPTZ '2025-01-03 03:00:00Z'),
             ('payment', TIMESTAMPTZ '2025-01-20 00:00:00Z'),
             ('refund', NULL),
             ('shipment', TIMESTAMPTZ '2025-01-24 12:00:00Z')) AS marks(entity, mark)
    ON contains(lower(event_type), entity)
WHERE (mark IS NULL OR ingested_at > mark) AND ingested_at <= TIMESTAMPTZ '2025-01-27 00:00:00Z'
