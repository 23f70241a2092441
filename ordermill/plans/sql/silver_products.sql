-- uses: latest_catalog_load
SELECT product_id, nullif(trim(min(product_category_name), ' '), '') AS product_category_name
FROM latest_catalog_load
WHERE sheet_name = 'products' AND product_id IS NOT NULL
GROUP BY product_id
