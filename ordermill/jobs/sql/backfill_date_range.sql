-- uses: shop_verdicts, history
SELECT business_date,
    count(*) FILTER (accepted AND table_name = 'orders') AS order_count,
    count(*) FILTER (accepted AND table_name = 'order_items') AS item_count,
    count(*) FILTER (accepted AND table_name = 'order_payments') AS payment_count,
    count(*) FILTER (NOT accepted) AS quarantined_rows,
    coalesce(sum(earned), 0)::DECIMAL(28, 2) AS revenue
FROM history LEFT JOIN shop_verdicts USING (business_date)
GROUP BY ALL
