-- uses: sold_items, dim_product
SELECT business_date, coalesce(product_category, 'Uncategorized') AS product_category,
    sum(price)::DECIMAL(28, 2) AS revenue, count(DISTINCT order_id) AS order_count, count(*) AS order_item_count
FROM sold_items LEFT JOIN dim_product USING (product_id)
GROUP BY 1, 2
