SELECT order_id, customer_id, vendor_id, gross_amount, currency, created_at
FROM fact_orders ANTI JOIN fact_payments USING (order_id)
WHERE status = 'paid'
