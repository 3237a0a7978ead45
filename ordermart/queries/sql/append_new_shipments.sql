-- with: normalize_shipments
FROM fact_shipments
UNION ALL
SELECT *, TIMESTAMPTZ '2025-02-08 00:00:00Z'
FROM normalize_shipments ANTI JOIN fact_shipments USING (shipment_id)
