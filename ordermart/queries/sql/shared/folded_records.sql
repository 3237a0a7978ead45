-- with: fold_order_versions, last_records
SELECT 'order' AS entity, * RENAME (gross_amount AS amount) FROM fold_order_versions
UNION ALL BY NAME FROM last_records WHERE entity <> 'order'
