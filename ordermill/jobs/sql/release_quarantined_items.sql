-- uses: item_copies, dim_product
SELECT business_date,
    count(*) FILTER (sound AND is_listed AND NOT was_listed) AS released_items,
    count(*) FILTER (sound AND was_listed AND NOT is_listed) AS withdrawn_items,
    count(*) FILTER (NOT is_listed) AS unknown_items,
    coalesce(sum(earned) FILTER (was_listed), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(earned) FILTER (is_listed), 0)::DECIMAL(28, 2) AS revenue_after
FROM (
    SELECT business_date, amount_failure IS NULL AS sound,
        if(sound AND order_status NOT IN ('canceled', 'unavailable'), parsed_price, NULL) AS earned,
        product_id IN (SELECT product_id FROM dim_product) AS is_listed,
        product_id IN (
            SELECT product_id FROM product_versions WHERE age = (SELECT least(max(age), 2) FROM catalog_loads)
        ) AS was_listed
    FROM item_copies
    WHERE age = 1 AND identity_failure IS NULL
)
GROUP BY business_date
HAVING bool_or(is_listed AND NOT was_listed)
