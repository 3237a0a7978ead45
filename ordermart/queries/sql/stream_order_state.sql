-- with: fold_order_versions
FROM fold_order_versions
