SELECT review_answer_timestamp::DATE AS answer_date, count(*) AS review_count,
    count(*) FILTER (review_score <= 2) AS low_score_count, avg(review_score) AS mean_score
FROM (SELECT DISTINCT * FROM shop_order_reviews)
WHERE review_score BETWEEN 1 AND 5 AND review_answer_timestamp IS NOT NULL
GROUP BY 1
