-- uses: history
SELECT business_date AS calendar_date, count(order_id) AS open_orders,
    count(*) FILTER (order_estimated_delivery_date::DATE < business_date) AS overdue_orders
FROM history
LEFT JOIN (
    FROM shop_orders
    WHERE order_status NOT IN ('canceled', 'unavailable')
        AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
) ON order_purchase_timestamp::DATE <= business_date
    AND business_date < coalesce(order_delivered_customer_date::DATE, DATE 'infinity')
GROUP BY business_date
