FROM fact_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC) = 1
