-- with: batch_payment_keys as field_keys, normalize_payments
FROM normalize_payments
