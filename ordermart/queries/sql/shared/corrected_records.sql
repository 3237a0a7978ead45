-- with: stored_records, upsert_orders_full_row
SELECT 'order' AS entity, * RENAME (gross_amount AS amount) FROM upsert_orders_full_row
UNION ALL BY NAME FROM stored_records WHERE entity <> 'order'
