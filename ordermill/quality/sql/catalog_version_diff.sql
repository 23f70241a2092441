-- uses: product_versions
SELECT catalog_loads._loaded_at AS loaded_at, product_id,
    CASE WHEN old_category IS NULL THEN 'added' WHEN new_category IS NULL THEN 'removed' ELSE 'recategorized' END
        AS change_type,
    old_category, new_category
FROM (SELECT age - 1 AS age, product_id, product_category AS old_category FROM product_versions)
FULL JOIN (SELECT age, product_id, product_category AS new_category FROM product_versions) USING (age, product_id)
JOIN catalog_loads USING (age)
WHERE old_category IS DISTINCT FROM new_category AND catalog_loads.age < (SELECT max(age) FROM catalog_loads)
