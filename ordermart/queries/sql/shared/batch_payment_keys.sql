-- with: parsed_events, core_payment_keys
SELECT core_payment_keys.*
FROM core_payment_keys JOIN parsed_events ON contains(lower(event_type), entity)
WHERE json_exists(doc, '$.' || source_key)
QUALIFY row_number() OVER (PARTITION BY field ORDER BY priority) = 1
UNION ALL FROM all_keys WHERE entity = 'envelope'
