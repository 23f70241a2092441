-- uses: item_verdicts
SELECT product_id, count(*) AS item_count, min(business_date) AS first_date, max(business_date) AS last_date,
    sum(if(amount_failure IS NULL AND order_status NOT IN ('canceled', 'unavailable'), parsed_price, 0))::DECIMAL(28, 2)
        AS withheld_revenue,
    (SELECT max(_loaded_at) FROM product_versions p WHERE p.product_id = i.product_id) AS last_listed_at
FROM item_verdicts i
WHERE age = 1 AND failure_reason = 'unknown product'
GROUP BY product_id
