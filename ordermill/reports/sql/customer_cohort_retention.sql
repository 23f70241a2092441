WITH purchases AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month,
        min(month) OVER (PARTITION BY person) AS cohort_month
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT person) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
