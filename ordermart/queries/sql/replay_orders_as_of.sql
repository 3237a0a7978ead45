-- with: order_folds, record_versions
SELECT past.* EXCLUDE (moment),
       (SELECT count(DISTINCT event_id) FROM record_versions
        WHERE entity = 'order' AND record_id = past.order_id
          AND ingested_at > TIMESTAMPTZ '2025-01-18 00:00:00Z') AS later_events,
       struct_update(past, moment := 'now') IS DISTINCT FROM present AS changed_since
FROM order_folds AS past JOIN order_folds AS present ON past.order_id = present.order_id
WHERE past.moment = 'audit' AND present.moment = 'now'
