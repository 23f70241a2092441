-- uses: integer_texts, money_texts, time_texts
WITH cells AS (
    FROM (SELECT order_item_id, price, freight_value FROM bronze_order_items)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (order_item_id, price, freight_value))
    UNION ALL
    FROM (SELECT payment_sequential, payment_installments, payment_value FROM bronze_order_payments)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (payment_sequential, payment_installments, payment_value))
    UNION ALL
    FROM (SELECT COLUMNS('purchase|estimated|delivered_customer') FROM bronze_orders)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
            order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date
        ))
)
SELECT column_name, count(cells.column_name) - count(cells.raw) AS null_count,
    count(i.parsed) + count(m.parsed) + count(t.parsed) AS parsed_count,
    count(cells.raw) - parsed_count AS failed_count,
    coalesce(min(i.parsed)::VARCHAR, min(m.parsed)::VARCHAR, min(t.parsed)::VARCHAR) AS min_value,
    coalesce(max(i.parsed)::VARCHAR, max(m.parsed)::VARCHAR, max(t.parsed)::VARCHAR) AS max_value
FROM (
    SELECT unnest([
        'order_item_id', 'price', 'freight_value', 'payment_sequential', 'payment_installments', 'payment_value',
        'order_purchase_timestamp', 'order_estimated_delivery_date', 'order_delivered_customer_date'
    ]) AS column_name
)
LEFT JOIN cells USING (column_name)
LEFT JOIN integer_texts i ON i.raw = if(regexp_matches(column_name, '_id|sequential|installments'), cells.raw, NULL)
LEFT JOIN money_texts m ON m.raw = if(regexp_matches(column_name, 'price|value'), cells.raw, NULL)
LEFT JOIN time_texts t ON t.raw = if(regexp_matches(column_name, 'timestamp|date'), cells.raw, NULL)
GROUP BY column_name
