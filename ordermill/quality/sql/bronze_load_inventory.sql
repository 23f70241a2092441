-- uses: shop_loads
SELECT _business_date AS business_date, _loaded_at AS loaded_at,
    CASE WHEN age = 1 THEN 'current' WHEN age > 1 THEN 'superseded' ELSE 'uncommitted' END AS state,
    count(*) FILTER (entity = 'order') AS order_rows,
    count(*) FILTER (entity = 'item') AS item_rows,
    count(*) FILTER (entity = 'payment') AS payment_rows
FROM (
    SELECT _business_date, _loaded_at, 'order' AS entity FROM bronze_orders
    UNION ALL SELECT _business_date, _loaded_at, 'item' FROM bronze_order_items
    UNION ALL SELECT _business_date, _loaded_at, 'payment' FROM bronze_order_payments
)
FULL JOIN shop_loads USING (_business_date, _loaded_at)
GROUP BY ALL
