-- uses: fact_order_items, dim_product
SELECT *, date_trunc('month', business_date)::DATE AS month
FROM fact_order_items JOIN dim_product USING (product_id)
WHERE counts_as_revenue
