-- uses: products_bought_together
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbor
    FROM products_bought_together WHERE 10 * pair_orders >= greatest(orders_a, orders_b)
),
reached AS (
    SELECT DISTINCT product_id, product_id AS origin FROM baskets
    UNION
    SELECT neighbor, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbor
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
