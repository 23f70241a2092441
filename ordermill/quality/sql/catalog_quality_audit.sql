-- uses: silver_products, silver_product_categories
WITH product_rows AS (SELECT product_id AS id FROM latest_catalog_load WHERE sheet_name = 'products'),
translation_rows AS (
    SELECT product_category_name AS id FROM latest_catalog_load WHERE sheet_name = 'category_translation'
)
SELECT 'missing product_id' AS finding, count(*) - count(id) AS finding_count FROM product_rows
UNION ALL SELECT 'surplus product row', count(id) - count(DISTINCT id) FROM product_rows
UNION ALL SELECT 'missing category name', count(*) - count(id) FROM translation_rows
UNION ALL SELECT 'surplus translation row', count(id) - count(DISTINCT id) FROM translation_rows
UNION ALL SELECT 'uncategorized product', count(*) - count(product_category_name) FROM silver_products
UNION ALL SELECT 'untranslated product', count(product_category_name) - count(product_category_name_english)
    FROM silver_products LEFT JOIN silver_product_categories USING (product_category_name)
UNION ALL SELECT 'unused translation', count(*)
    FROM silver_product_categories ANTI JOIN silver_products USING (product_category_name)
