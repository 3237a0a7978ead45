-- with: stored_records
SELECT table_name, required_column, count(record_id) AS row_count,
       count(DISTINCT record_id) AS distinct_keys
FROM (VALUES ('fact_orders', 'order_id'), ('fact_payments', 'payment_id'),
             ('fact_refunds', 'refund_id'), ('fact_shipments', 'shipment_id'),
             ('fact_order_daily', 'report_date'), ('dim_customer', 'customer_id'),
             ('dim_product', 'product_id'), ('dim_date', 'date_key'))
    AS star(table_name, required_column)
LEFT JOIN stored_records ON required_column = entity || '_id'
GROUP BY ALL
