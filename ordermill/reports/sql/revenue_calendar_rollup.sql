-- uses: sales, dim_date
SELECT y AS year, m AS month, product_category, sum(price)::DECIMAL(28, 2) AS revenue,
    sum(if(isodow(business_date) >= 6, price, 0))::DECIMAL(28, 2) AS weekend_revenue,
    count(DISTINCT order_id) AS order_count, count(*) AS order_item_count
FROM (SELECT *, year(business_date)::INTEGER AS y, month(business_date)::INTEGER AS m FROM sales)
WHERE business_date IN (SELECT calendar_date FROM dim_date)
GROUP BY ROLLUP (y, m), ROLLUP (product_category)
HAVING count(*) > 0
