-- uses: shop_loads, time_texts
-- The order rows of every committed load, each load judged on its own.
SELECT *, coalesce(if(order_id IS NULL, 'missing order_id', NULL), if(occurrence > 1, 'duplicate order_id', NULL), flaw)
    AS failure_reason
FROM (
    SELECT *, if(order_id IS NULL, NULL, row_number() OVER (
        PARTITION BY _business_date, _loaded_at, order_id
        ORDER BY flaw IS NOT NULL, order_status, order_purchase_timestamp, customer_id, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    ))::INTEGER AS occurrence
    FROM (
        SELECT o.*, _business_date AS business_date, age, seniority,
            bought.parsed AS purchased_at, promised.parsed AS estimated_delivery_at, arrived.parsed AS delivered_at,
            coalesce(
                if(customer_id IS NULL, 'missing customer_id', NULL),
                if(bought.parsed IS NULL, 'invalid order_purchase_timestamp', NULL),
                if(order_status IS NULL, 'missing order_status', NULL),
                if(order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered',
                    'canceled', 'unavailable'), NULL, 'unknown order_status')
            ) AS flaw
        FROM bronze_orders o
        JOIN shop_loads USING (_business_date, _loaded_at)
        LEFT JOIN time_texts bought ON bought.raw = order_purchase_timestamp
        LEFT JOIN time_texts promised ON promised.raw = order_estimated_delivery_date
        LEFT JOIN time_texts arrived ON arrived.raw = order_delivered_customer_date
    )
)
