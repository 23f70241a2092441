-- uses: time_texts
SELECT _business_date AS business_date, order_id, customer_id, order_status, bought.parsed AS purchased_at,
    promised.parsed AS estimated_delivery_at, arrived.parsed AS delivered_at, _loaded_at AS loaded_at
FROM bronze_orders
JOIN time_texts bought ON bought.raw = order_purchase_timestamp
LEFT JOIN time_texts promised ON promised.raw = order_estimated_delivery_date
LEFT JOIN time_texts arrived ON arrived.raw = order_delivered_customer_date
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IN
    ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY _loaded_at DESC, _business_date DESC, order_status, order_purchase_timestamp, customer_id,
        order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
)
