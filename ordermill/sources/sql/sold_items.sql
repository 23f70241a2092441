-- The shop's items whose order counts as revenue, with the order's columns.
SELECT *, order_purchase_timestamp::DATE AS business_date
FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable')
