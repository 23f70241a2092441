-- uses: bronze_load_inventory, row_verdicts
SELECT business_date, entity, bronze_rows, count(record_key) - count(failure_reason) AS silver_rows,
    count(failure_reason) AS quarantined_rows, bronze_rows = count(record_key) AS balanced
FROM (
    SELECT business_date, loaded_at, unnest(['order', 'order_item', 'payment']) AS entity,
        unnest([order_rows, item_rows, payment_rows]) AS bronze_rows
    FROM bronze_load_inventory WHERE state = 'current'
)
LEFT JOIN row_verdicts USING (business_date, loaded_at, entity)
GROUP BY business_date, entity, bronze_rows
