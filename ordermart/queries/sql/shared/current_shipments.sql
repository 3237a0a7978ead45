FROM fact_shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _ingested_at DESC) = 1
