-- uses: bronze_load_inventory
SELECT table_name, date_trunc('month', business_date)::DATE AS month, sum(n)::BIGINT AS rows_before,
    sum(if(state = 'current', n, 0))::BIGINT AS rows_kept
FROM (
    SELECT business_date, state, unnest(['orders', 'order_items', 'order_payments']) AS table_name,
        unnest([order_rows, item_rows, payment_rows]) AS n
    FROM bronze_load_inventory
)
WHERE n > 0
GROUP BY ALL
