-- uses: silver_order_items, silver_orders
SELECT business_date, order_id, order_item_id, product_id, seller_id, order_status, price, freight,
    order_status <> 'canceled' AND order_status <> 'unavailable' AS counts_as_revenue
FROM silver_order_items JOIN silver_orders USING (business_date, order_id)
