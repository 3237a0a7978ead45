-- The rows of all four facts.
SELECT 'order' AS entity, order_id AS record_id, * RENAME (gross_amount AS amount) FROM fact_orders
UNION ALL BY NAME SELECT 'payment' AS entity, payment_id AS record_id, * FROM fact_payments
UNION ALL BY NAME SELECT 'refund' AS entity, refund_id AS record_id, * FROM fact_refunds
UNION ALL BY NAME SELECT 'shipment' AS entity, shipment_id AS record_id, * FROM fact_shipments
