-- uses: payment_verdicts
SELECT business_date, order_id, payment_sequential, payment_type, payment_value, occurrence, failure_reason
FROM payment_verdicts WHERE age = 1
