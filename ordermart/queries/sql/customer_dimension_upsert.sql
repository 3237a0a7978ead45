WITH dates AS (
    SELECT customer_id, min(created_at) AS first_order_date,
           min(created_at) FILTER (row_id IS NULL) AS stored_date, bool_or(row_id IS NULL) AS is_stored
    FROM (FROM fact_orders UNION ALL BY NAME FROM staged_orders)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, first_order_date,
       CASE WHEN NOT is_stored THEN 'inserted'
            WHEN first_order_date IS DISTINCT FROM stored_date THEN 'updated'
            ELSE 'kept' END AS outcome
FROM dates
