SELECT customer_state, count(*) AS order_count, quantile_cont(duration, 0.5) AS median_days,
    quantile_cont(duration, 0.9) AS p90_days, quantile_cont(duration, 0.99) AS p99_days
FROM (
    SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6 AS duration
    FROM shop_orders
)
LEFT JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered' AND duration >= 0
GROUP BY customer_state
