-- uses: sold_items
SELECT product_id, revenue, row_number() OVER ranking AS product_rank,
    (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT product_id, sum(price)::DECIMAL(28, 2) AS revenue FROM sold_items GROUP BY 1)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
