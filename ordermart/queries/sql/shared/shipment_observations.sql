-- with: readings
SELECT DISTINCT own.shipment_id, seen.status, seen.status_at
FROM readings AS own JOIN readings AS seen USING (row_no, entity)
WHERE own.shipment_id IS NOT NULL AND (seen.element_no > 0 OR seen.list_length IS NULL)
  AND seen.status IS NOT NULL AND seen.status_at IS NOT NULL
