SELECT * EXCLUDE (row_id) REPLACE (if(isnan(gross_amount), NULL, gross_amount) AS gross_amount)
FROM staged_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1
