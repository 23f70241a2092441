-- Every text in an integer column that parses, with its value.
SELECT * FROM (
    SELECT DISTINCT raw, CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN try_cast(raw AS INTEGER) END AS parsed
    FROM (
        SELECT order_item_id AS raw FROM bronze_order_items
        UNION ALL SELECT unnest([payment_sequential, payment_installments]) FROM bronze_order_payments
        UNION ALL SELECT product_weight_g FROM bronze_catalog
    )
)
WHERE parsed IS NOT NULL
