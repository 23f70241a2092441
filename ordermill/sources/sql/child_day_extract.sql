-- uses: extracted_orders, history
SELECT i.*, _business_date
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) i
JOIN extracted_orders USING (order_id)
JOIN history ON business_date = _business_date
