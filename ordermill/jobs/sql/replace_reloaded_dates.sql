-- uses: row_verdicts
WITH measured AS (
    SELECT business_date, age, seniority, entity = 'order_item' AND failure_reason IS NULL AS is_fact,
        failure_reason IS NOT NULL AS is_reject
    FROM row_verdicts
    UNION ALL BY NAME
    SELECT business_date, age, seniority, parsed_price AS earned
    FROM item_verdicts WHERE failure_reason IS NULL AND order_status NOT IN ('canceled', 'unavailable')
)
SELECT business_date,
    count(*) FILTER (is_fact AND seniority = 1) AS items_before,
    count(*) FILTER (is_fact AND age = 1) AS items_after,
    count(*) FILTER (is_reject AND seniority = 1) AS quarantined_before,
    count(*) FILTER (is_reject AND age = 1) AS quarantined_after,
    coalesce(sum(earned) FILTER (seniority = 1), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(earned) FILTER (age = 1), 0)::DECIMAL(28, 2) AS revenue_after
FROM (SELECT _business_date AS business_date FROM shop_loads WHERE age = 2) LEFT JOIN measured USING (business_date)
GROUP BY ALL
