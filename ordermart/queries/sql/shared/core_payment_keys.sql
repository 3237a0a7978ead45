-- with: field_keys as all_keys
FROM all_keys
WHERE entity = 'payment'
  AND source_key NOT IN ('txRef', 'txn', 'order', 'payment_state', 'amount_paid', 'amt', 'ccy',
                         'paymentMethod', 'paidAt', 'timestamp')
