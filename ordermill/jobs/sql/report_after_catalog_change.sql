-- uses: item_copies, dim_product
SELECT business_date, coalesce(now.product_category, 'Uncategorized') AS product_category,
    sum(parsed_price)::DECIMAL(28, 2) AS revenue, count(DISTINCT order_id) AS order_count, count(*) AS order_item_count
FROM item_copies
JOIN product_versions earlier USING (product_id)
LEFT JOIN dim_product now USING (product_id)
WHERE item_copies.age = 1 AND earlier.age = (SELECT least(max(age), 2) FROM catalog_loads)
    AND identity_failure IS NULL AND amount_failure IS NULL AND order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
