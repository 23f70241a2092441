SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    count(order_id) OVER person AS order_count,
    min(order_purchase_timestamp) OVER person AS first_purchase_at,
    max(order_purchase_timestamp) OVER person AS last_purchase_at
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
WINDOW person AS (PARTITION BY customer_unique_id)
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, customer_id) = 1
