-- The delivered orders that have both a delivery time and an estimate.
SELECT order_id, order_delivered_customer_date AS delivered_at,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_late,
    days_late > 0 AS is_late
FROM shop_orders
WHERE order_status = 'delivered' AND days_late IS NOT NULL
