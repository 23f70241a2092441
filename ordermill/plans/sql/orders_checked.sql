-- uses: order_verdicts
SELECT business_date, order_id, customer_id, order_status, order_purchase_timestamp, occurrence, failure_reason
FROM order_verdicts WHERE age = 1
