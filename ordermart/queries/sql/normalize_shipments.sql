-- with: last_records
SELECT shipment_id, order_id, vendor_id, status, carrier, dispatched_at, delivered_at
FROM last_records
WHERE entity = 'shipment'
