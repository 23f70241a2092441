-- uses: history, sold_items, daily_revenue_by_category, silver_quarantine
SELECT business_date,
    coalesce(in_shop, 0)::DECIMAL(28, 2) AS source_revenue,
    coalesce(in_gold, 0)::DECIMAL(28, 2) AS gold_revenue,
    (source_revenue - gold_revenue)::DECIMAL(28, 2) AS difference,
    coalesce(rejects, 0) AS quarantined_rows,
    business_date IN (SELECT _business_date FROM shop_loads) AS has_load,
    difference = 0 AS matches
FROM history
LEFT JOIN (SELECT business_date, sum(price) AS in_shop FROM sold_items GROUP BY 1) USING (business_date)
LEFT JOIN (SELECT business_date, sum(revenue) AS in_gold FROM daily_revenue_by_category GROUP BY 1)
    USING (business_date)
LEFT JOIN (SELECT business_date, count(*) AS rejects FROM silver_quarantine GROUP BY 1) USING (business_date)
