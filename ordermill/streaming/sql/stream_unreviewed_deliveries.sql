SELECT * FROM (
    SELECT order_id, customer_id, order_delivered_customer_date AS delivered_at, delivered_at + INTERVAL 7 DAY AS due_at
    FROM shop_orders WHERE order_status = 'delivered' AND delivered_at IS NOT NULL
) d
WHERE NOT EXISTS (
    FROM shop_order_reviews r WHERE r.order_id = d.order_id AND review_answer_timestamp BETWEEN delivered_at AND due_at
)
