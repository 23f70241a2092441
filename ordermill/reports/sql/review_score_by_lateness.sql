-- uses: judged_orders, latest_review_per_order
SELECT days_late, count(*) AS order_count, count(review_score) AS reviewed_orders, avg(review_score) AS mean_score,
    avg((review_score <= 2)::INTEGER) AS low_score_share
FROM judged_orders LEFT JOIN latest_review_per_order USING (order_id)
GROUP BY days_late
