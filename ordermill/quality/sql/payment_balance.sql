SELECT order_id, order_status,
    coalesce(due, 0)::DECIMAL(28, 2) AS amount_due, coalesce(paid, 0)::DECIMAL(28, 2) AS amount_paid,
    (amount_paid - amount_due)::DECIMAL(28, 2) AS difference,
    CASE WHEN due IS NULL THEN 'no items' WHEN paid IS NULL THEN 'no payments'
        WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM shop_orders
LEFT JOIN (SELECT order_id, sum(price + freight_value) AS due FROM shop_order_items GROUP BY 1) USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM shop_order_payments GROUP BY 1) USING (order_id)
WHERE difference <> 0
