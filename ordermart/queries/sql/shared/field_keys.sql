-- The payload keys of every field, by priority.
SELECT entity, field, unnest(keys) AS source_key, generate_subscripts(keys, 1) AS priority
FROM (VALUES
    ('envelope', 'event_at', ['event_time']),
    ('order', 'order_id', ['order_id', 'orderId', 'id', 'orderRef', 'order.id', 'order']),
    ('order', 'customer_id', ['customer_id', 'customerId', 'cust_id', 'user_id', 'customerID']),
    ('order', 'vendor_id', ['vendor_id', 'vendorId', 'vendor']),
    ('order', 'status', ['status', 'order_status', 'state']),
    ('order', 'currency', ['currency', 'currency_code', 'currencyCode', 'ccy']),
    ('order', 'amount', ['amount', 'total', 'gross_amount', 'total_amount', 'totalAmount']),
    ('order', 'email', ['email', 'buyerEmail', 'customer.email', 'buyer.email']),
    ('order', 'created_at', ['created_at', 'order_date', 'createdAt', 'created', 'order.ts']),
    ('order', 'updated_at', ['updated_at', 'updatedAt', 'modified_at', 'ts']),
    ('payment', 'payment_id', ['payment_id', 'paymentId', 'transaction_id', 'id', 'txRef', 'txn']),
    ('payment', 'order_id', ['order_id', 'orderId', 'orderRef', 'order']),
    ('payment', 'status', ['status', 'payment_status', 'state', 'payment_state']),
    ('payment', 'amount', ['amount', 'amountPaid', 'payment_amount', 'total', 'amount_paid', 'amt']),
    ('payment', 'currency', ['currency', 'currencyCode', 'currency_code', 'ccy']),
    ('payment', 'payment_method', ['payment_method', 'method', 'channel', 'paymentMethod']),
    ('payment', 'attempted_at',
     ['attempted_at', 'paid_at', 'payment_date', 'created_at', 'createdAt', 'paidAt', 'timestamp']),
    ('refund', 'refund_id', ['refund_id', 'refundId', 'id']),
    ('refund', 'order_id', ['order_id', 'orderId', 'orderRef', 'order']),
    ('refund', 'payment_id', ['payment_id', 'paymentId']),
    ('refund', 'amount', ['amount', 'refund_amount', 'refundAmount', 'amt']),
    ('refund', 'currency', ['currency', 'currency_code', 'currencyCode', 'ccy']),
    ('refund', 'reason', ['reason', 'refund_reason', 'description']),
    ('refund', 'refunded_at', ['refunded_at', 'refundedAt', 'refund_date', 'created_at', 'ts']),
    ('shipment', 'shipment_id', ['shipment_id', 'shipmentId', 'tracking', 'id', 'tracking_code']),
    ('shipment', 'order_id', ['order_id', 'orderId', 'orderRef', 'order.id']),
    ('shipment', 'status', ['status', 'shipment_status', 'state']),
    ('shipment', 'carrier', ['carrier', 'courier', 'shipping_carrier']),
    ('shipment', 'status_at', ['updateTime', 'update_time', 'time', 'ts']),
    ('shipment', 'dispatched_at', ['dispatched_at', 'dispatch_date', 'shipped_at']),
    ('shipment', 'delivered_at', ['delivered_at', 'delivery_date', 'completed_at']),
    ('line', 'sku', ['sku', 'productSku']),
    ('line', 'quantity', ['qty', 'quantity']),
    ('line', 'unit_price', ['price', 'unit_price']),
    ('entry', 'status', ['status']),
    ('entry', 'status_at', ['time'])
) AS fields(entity, field, keys)
