-- uses: sold_items, judged_orders, latest_review_per_order
SELECT seller_id, sum(earned)::DECIMAL(28, 2) AS revenue, count(*) AS order_count,
    sum(missed)::BIGINT AS missed_limit_items, avg(is_late::INTEGER) AS late_rate,
    avg(review_score) AS mean_review_score
FROM (
    SELECT seller_id, order_id, sum(price) AS earned,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed
    FROM sold_items GROUP BY ALL
)
LEFT JOIN judged_orders USING (order_id)
LEFT JOIN latest_review_per_order USING (order_id)
GROUP BY seller_id
