WITH versions AS (
    SELECT * REPLACE (if(isnan(gross_amount), NULL, gross_amount) AS gross_amount)
    FROM staged_orders
    WHERE order_id IS NOT NULL
    UNION ALL BY NAME FROM fact_orders
), oldest AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id NULLS FIRST) = 1
), newest AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, row_id DESC NULLS LAST) = 1
)
SELECT order_id, oldest.customer_id, oldest.vendor_id, newest.status, newest.gross_amount,
       oldest.currency, oldest.created_at, newest.updated_at, newest._ingested_at
FROM oldest JOIN newest USING (order_id)
