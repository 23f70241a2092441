-- uses: item_copies, product_versions
WITH moment AS (SELECT TIMESTAMPTZ '2018-07-01 00:00:00+00' AS instant)
SELECT business_date, product_category, sum(parsed_price)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(*) AS order_item_count
FROM item_copies
JOIN (
    SELECT _business_date, max(_loaded_at) AS _loaded_at FROM shop_loads WHERE _loaded_at <= (FROM moment) GROUP BY 1
) USING (_business_date, _loaded_at)
JOIN product_versions p USING (product_id)
WHERE p.age = (SELECT min(age) FROM catalog_loads WHERE _loaded_at <= (FROM moment))
    AND identity_failure IS NULL AND amount_failure IS NULL AND order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
