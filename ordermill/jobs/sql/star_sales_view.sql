-- uses: fact_order_items, silver_orders, dim_date, dim_product, dim_customer
SELECT f.*, day_of_week, is_weekend, coalesce(product_category, 'Uncategorized') AS product_category,
    person.customer_unique_id, person.customer_city, person.customer_state, seller_city, seller_state
FROM fact_order_items f
JOIN silver_orders USING (business_date, order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN dim_customer person USING (customer_unique_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN shop_sellers USING (seller_id)
LEFT JOIN dim_date ON calendar_date = f.business_date
