-- uses: dim_product
-- Whether Silver accepts each shop row. The shop's types and keys leave only statuses, products and signs to fail.
WITH dated AS (
    SELECT order_id, order_purchase_timestamp::DATE AS business_date,
        order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered') AS earns,
        earns OR order_status IN ('canceled', 'unavailable') AS known
    FROM shop_orders
)
SELECT business_date, 'orders' AS table_name, known AS accepted FROM dated
UNION ALL BY NAME
SELECT business_date, 'order_payments' AS table_name, known AND payment_value >= 0 AS accepted
FROM shop_order_payments JOIN dated USING (order_id)
UNION ALL BY NAME
SELECT business_date, 'order_items' AS table_name, order_id, product_category,
    known AND product_category IS NOT NULL AND least(price, freight_value) >= 0 AS accepted,
    if(accepted AND earns, price, NULL) AS earned
FROM shop_order_items JOIN dated USING (order_id) LEFT JOIN dim_product USING (product_id)
