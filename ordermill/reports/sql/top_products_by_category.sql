-- uses: sales
SELECT month, product_category,
    (row_number() OVER (peers ORDER BY sum(price) DESC, product_id))::INTEGER AS product_rank,
    product_id, sum(price)::DECIMAL(28, 2) AS revenue, count(*) AS item_count,
    sum(price) / nullif(sum(sum(price)) OVER peers, 0) AS category_share
FROM sales
GROUP BY month, product_category, product_id
WINDOW peers AS (PARTITION BY month, product_category)
QUALIFY product_rank <= 5
