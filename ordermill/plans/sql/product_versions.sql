-- uses: catalog_loads
-- The product dimension of every committed catalog.
SELECT _loaded_at, age, product_id, category AS product_category_name,
    coalesce(english, category, 'Uncategorized') AS product_category
FROM (
    SELECT _loaded_at, product_id, nullif(trim(min(product_category_name), ' '), '') AS category
    FROM bronze_catalog WHERE sheet_name = 'products' AND product_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT _loaded_at, product_category_name AS category,
        nullif(trim(min(product_category_name_english), ' '), '') AS english
    FROM bronze_catalog WHERE sheet_name = 'category_translation' GROUP BY ALL
) USING (_loaded_at, category)
JOIN catalog_loads USING (_loaded_at)
