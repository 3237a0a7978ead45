SELECT *, count(*) OVER same_id - 1 AS removed_count,
       count(DISTINCT [status]) OVER same_id > 1 AS status_changed
FROM fact_shipments
WINDOW same_id AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (same_id ORDER BY _ingested_at DESC) = 1
