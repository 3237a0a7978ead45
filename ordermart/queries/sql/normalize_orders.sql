-- with: last_records
SELECT order_id, customer_id, vendor_id, status, amount AS gross_amount, currency, created_at,
       updated_at
FROM last_records
WHERE entity = 'order'
