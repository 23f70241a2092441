-- uses: latest_catalog_load
SELECT product_category_name, nullif(trim(min(product_category_name_english), ' '), '') AS product_category_name_english
FROM latest_catalog_load
WHERE sheet_name = 'category_translation' AND product_category_name IS NOT NULL
GROUP BY product_category_name
