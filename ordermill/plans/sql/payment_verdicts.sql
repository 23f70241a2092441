-- uses: shop_loads, parent_orders, integer_texts, money_texts
-- The payment rows of every committed load, each load judged on its own.
SELECT *, coalesce(
    if(order_id IS NULL, 'missing order_id', NULL),
    if(line IS NULL, 'invalid payment_sequential', NULL),
    if(occurrence > 1, 'duplicate payment', NULL),
    if(has_parent, NULL, 'unknown order'),
    if(order_status IS NULL, 'parent order quarantined', NULL),
    if(parsed_value >= 0, NULL, if(parsed_value < 0, 'negative payment_value', 'invalid payment_value'))
) AS failure_reason
FROM (
    SELECT p.*, _business_date AS business_date, age, seniority, has_parent, order_status,
        n.parsed AS line, k.parsed AS parsed_installments, v.parsed AS parsed_value,
        if(order_id IS NULL OR n.parsed IS NULL, NULL, row_number() OVER (
            PARTITION BY _business_date, _loaded_at, order_id, n.parsed
            ORDER BY coalesce(v.parsed < 0, true), payment_type, payment_value, payment_installments, payment_sequential
        ))::INTEGER AS occurrence
    FROM bronze_order_payments p
    JOIN shop_loads USING (_business_date, _loaded_at)
    LEFT JOIN parent_orders USING (_business_date, _loaded_at, order_id)
    LEFT JOIN integer_texts n ON n.raw = payment_sequential
    LEFT JOIN integer_texts k ON k.raw = payment_installments
    LEFT JOIN money_texts v ON v.raw = payment_value
)
