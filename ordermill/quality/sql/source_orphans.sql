SELECT reference_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'order_items.order_id' AS reference_name, order_id AS missing_id
        FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_payments.order_id', order_id FROM shop_order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_reviews.order_id', order_id FROM shop_order_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM shop_order_items ANTI JOIN shop_sellers USING (seller_id)
    UNION ALL SELECT 'orders.customer_id', customer_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
)
GROUP BY ALL
