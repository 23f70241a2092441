-- uses: sales
SELECT month, sum(price)::DECIMAL(28, 2) AS revenue, sum(freight)::DECIMAL(28, 2) AS freight,
    count(DISTINCT order_id) AS order_count, revenue / order_count AS average_order_value
FROM sales
GROUP BY month
