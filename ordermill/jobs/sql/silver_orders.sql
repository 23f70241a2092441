-- uses: order_verdicts
SELECT business_date, order_id, customer_id, order_status, purchased_at, estimated_delivery_at, delivered_at
FROM order_verdicts WHERE age = 1 AND failure_reason IS NULL
