-- uses: sales
SELECT business_date, product_category, sum(price)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(*) AS order_item_count
FROM sales
GROUP BY ALL
