-- uses: sold_items
SELECT seller_state, customer_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(price)::DECIMAL(28, 2) AS revenue, sum(freight_value)::DECIMAL(28, 2) AS freight,
    freight / nullif(revenue, 0) AS freight_ratio
FROM sold_items LEFT JOIN shop_sellers USING (seller_id) LEFT JOIN shop_customers USING (customer_id)
GROUP BY seller_state, customer_state
