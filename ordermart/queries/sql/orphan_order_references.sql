-- with: readings
WITH creations AS (
    SELECT order_id, min(ingested_at) AS order_ingested_at
    FROM readings
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), first_rows AS (
    FROM readings QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY event_id)
)
SELECT DISTINCT entity, event_id, vendor, order_id, ingested_at,
       CASE WHEN order_id IS NULL THEN 'no_reference'
            WHEN order_ingested_at IS NULL THEN 'unknown_order'
            WHEN ingested_at < order_ingested_at THEN 'before_order' END AS finding,
       order_ingested_at
FROM first_rows ANTI JOIN fact_orders USING (order_id) LEFT JOIN creations USING (order_id)
WHERE shape IN ('payment', 'refund', 'shipment') AND finding IS NOT NULL
