-- uses: silver_orders
SELECT date_trunc('month', business_date)::DATE AS month, customer_state, count(*) AS order_count,
    count(is_late) AS judged_orders, count(*) FILTER (is_late) AS late_orders, avg(is_late::INTEGER) AS late_rate
FROM (
    SELECT *, if(order_status = 'delivered', delivered_at::DATE > estimated_delivery_at::DATE, NULL) AS is_late
    FROM silver_orders
)
LEFT JOIN shop_customers USING (customer_id)
GROUP BY ALL
