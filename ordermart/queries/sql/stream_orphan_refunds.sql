-- with: readings
SELECT DISTINCT event_id, ingested_at, vendor, order_id, amount, refunded_at
FROM readings
ANTI JOIN fact_orders USING (order_id)
ANTI JOIN (SELECT order_id FROM readings WHERE created_at IS NOT NULL) USING (order_id)
WHERE shape = 'refund'
