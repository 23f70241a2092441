-- uses: sold_items
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT customer_unique_id,
        ((SELECT max(order_purchase_timestamp)::DATE FROM shop_orders) - max(business_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(28, 2) AS revenue
    FROM sold_items JOIN shop_customers USING (customer_id)
    GROUP BY customer_unique_id
)
