SELECT order_id, review_id, review_score, nullif(trim(review_comment_message, ' '), '') AS review_comment,
    review_answer_timestamp AS answered_at, count(DISTINCT review_id) OVER (PARTITION BY order_id) AS review_count
FROM shop_order_reviews SEMI JOIN shop_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC, review_creation_date DESC, review_id, review_score, review_comment_message
)
