FROM fact_refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY _ingested_at DESC) = 1
