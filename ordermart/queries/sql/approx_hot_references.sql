-- with: readings
WITH mentions AS (
    SELECT 'vendor' AS key_kind, vendor AS key_value FROM events_raw
    UNION ALL SELECT 'customer', customer_id FROM readings
    UNION ALL SELECT 'order', order_id FROM readings
)
SELECT key_kind, key_value, count(*) AS estimated_count,
       (sum(count(*)) OVER (PARTITION BY key_kind))::BIGINT AS total_count
FROM mentions
WHERE key_value IS NOT NULL
GROUP BY key_kind, key_value
QUALIFY 100 * estimated_count >= total_count
