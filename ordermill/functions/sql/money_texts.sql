-- Every text in a money column that parses, with its value cut to cents.
SELECT * FROM (
    SELECT DISTINCT raw,
        CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(split_part(raw, '.', 1) || '.' || rpad(split_part(raw, '.', 2), 2, '0') AS DECIMAL(18, 2))
        END AS parsed
    FROM (
        SELECT unnest([price, freight_value]) AS raw FROM bronze_order_items
        UNION ALL SELECT payment_value FROM bronze_order_payments
    )
)
WHERE parsed IS NOT NULL
