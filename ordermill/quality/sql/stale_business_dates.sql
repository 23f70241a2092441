-- uses: extracted_orders, child_day_extract, shop_loads
WITH extracted_payments AS (
    SELECT p.*, _business_date
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_payments) p JOIN extracted_orders USING (order_id)
),
fresh AS (
    SELECT _business_date, 'orders' AS table_name, [*COLUMNS('^[^_]')] AS content FROM extracted_orders
    UNION ALL SELECT _business_date, 'order_items', [*COLUMNS('^[^_]')] FROM child_day_extract
    UNION ALL SELECT _business_date, 'order_payments', [*COLUMNS('^[^_]')] FROM extracted_payments
),
landed AS (
    SELECT _business_date, table_name, content
    FROM (
        SELECT _business_date, _loaded_at, 'orders' AS table_name, [*COLUMNS('^[^_]')] AS content FROM bronze_orders
        UNION ALL SELECT _business_date, _loaded_at, 'order_items', [*COLUMNS('^[^_]')] FROM bronze_order_items
        UNION ALL SELECT _business_date, _loaded_at, 'order_payments', [*COLUMNS('^[^_]')] FROM bronze_order_payments
    )
    JOIN shop_loads USING (_business_date, _loaded_at)
    WHERE age = 1
)
SELECT business_date, table_name,
    count(*) FILTER (in_source) AS only_in_source, count(*) FILTER (NOT in_source) AS only_in_bronze
FROM (
    SELECT *, true AS in_source FROM (FROM fresh EXCEPT ALL FROM landed)
    UNION ALL SELECT *, false FROM (FROM landed EXCEPT ALL FROM fresh)
)
JOIN history ON business_date = _business_date
GROUP BY ALL
