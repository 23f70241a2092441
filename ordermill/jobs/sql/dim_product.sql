-- uses: product_versions
SELECT product_id, product_category_name, product_category FROM product_versions WHERE age = 1
