-- uses: payment_verdicts
SELECT business_date, order_id, line AS payment_sequential, payment_type,
    parsed_installments AS payment_installments, parsed_value AS payment_value
FROM payment_verdicts WHERE age = 1 AND failure_reason IS NULL
