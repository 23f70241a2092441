-- uses: item_copies, dim_product
-- The item rows of every committed load, judged against the current catalog.
SELECT i.*,
    coalesce(identity_failure, if(product_category IS NULL, 'unknown product', NULL), amount_failure) AS failure_reason
FROM item_copies i LEFT JOIN dim_product USING (product_id)
