SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS order_count,
    count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS lost_orders
FROM (
    SELECT order_status,
        time_bucket(INTERVAL 15 MINUTE, order_purchase_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM shop_orders
)
GROUP BY window_start
