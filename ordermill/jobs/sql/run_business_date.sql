-- uses: shop_verdicts
SELECT business_date, product_category, sum(earned)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(*) AS order_item_count
FROM shop_verdicts
WHERE business_date = DATE '2017-11-24' AND earned IS NOT NULL
GROUP BY ALL
