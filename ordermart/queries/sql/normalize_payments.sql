-- with: last_records
SELECT payment_id, order_id, vendor_id, status, amount, currency, payment_method, attempted_at
FROM last_records
WHERE entity = 'payment'
