-- with: dim_date_with_orders
SELECT 'date' AS dimension, date_key::VARCHAR AS member_key, day_of_week AS member_name,
       NULL::TIMESTAMPTZ AS first_order_date, NULL::VARCHAR AS category, NULL::DOUBLE AS unit_price
FROM dim_date_with_orders
UNION ALL
SELECT 'customer', customer_id, NULL, min(created_at), NULL, NULL
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT DISTINCT 'vendor', vendor_id, vendor_id, NULL, NULL, NULL
FROM fact_orders WHERE vendor_id IS NOT NULL
UNION ALL
SELECT 'product', 'UNKNOWN', 'Product data not available', NULL, 'N/A', 0
