-- uses: item_verdicts
SELECT business_date, order_id, order_item_id, product_id, price, freight_value, occurrence, failure_reason
FROM item_verdicts WHERE age = 1
