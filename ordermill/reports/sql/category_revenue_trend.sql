-- uses: history, daily_revenue_by_category
WITH series AS (
    SELECT business_date, product_category, coalesce(r.revenue, 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(r.revenue) OVER (in_time ROWS 6 PRECEDING), 0)::DECIMAL(28, 2) AS revenue_7d
    FROM history
    JOIN (SELECT DISTINCT product_category FROM daily_revenue_by_category JOIN history USING (business_date)) ON true
    LEFT JOIN daily_revenue_by_category r USING (business_date, product_category)
    WINDOW in_time AS (PARTITION BY product_category ORDER BY business_date)
)
SELECT *, revenue_7d / nullif(lag(revenue_7d, 7) OVER so_far, 0) AS weekly_growth,
    (sum(revenue) OVER so_far)::DECIMAL(28, 2) AS running_revenue
FROM series
WINDOW so_far AS (PARTITION BY product_category ORDER BY business_date)
