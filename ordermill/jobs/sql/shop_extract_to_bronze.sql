-- uses: shop_verdicts, history
SELECT business_date, table_name, count(accepted) AS row_count
FROM (SELECT business_date, unnest(['orders', 'order_items', 'order_payments']) AS table_name FROM history)
LEFT JOIN shop_verdicts USING (business_date, table_name)
GROUP BY ALL
