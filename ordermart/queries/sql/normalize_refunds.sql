-- with: last_records
SELECT record_id AS refund_id, order_id, payment_id, vendor_id, amount, currency, reason, refunded_at
FROM last_records
WHERE entity = 'refund'
