-- with: record_versions
-- Each order folded from all its versions ('now') and from those known at the audit instant.
SELECT moment, order_id,
       first(customer_id ORDER BY created_at IS NULL, event_no) AS customer_id,
       first(vendor_id ORDER BY created_at IS NULL, event_no) AS vendor_id,
       arg_max(status, event_no) AS status,
       arg_max(amount, event_no) AS gross_amount,
       arg_max_null(currency, event_no) FILTER (amount IS NOT NULL) AS currency,
       arg_min(created_at, event_no) AS created_at,
       arg_max(updated_at, event_no) AS updated_at
FROM record_versions JOIN (VALUES ('now'), ('audit')) AS moments(moment)
    ON moment = 'now' OR ingested_at <= TIMESTAMPTZ '2025-01-18 00:00:00Z'
WHERE entity = 'order'
GROUP BY ALL
