SELECT row_id, (_ingested_at AT TIME ZONE 'UTC')::DATE AS batch_date,
       nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
       nullif(vendor_id, '') AS vendor_id, nullif(status, '') AS status,
       if(isnan(gross_amount), NULL, gross_amount) AS gross_amount, nullif(currency, '') AS currency,
       created_at, updated_at, _ingested_at
FROM staged_orders
WHERE staged_orders.order_id IS NOT NULL
