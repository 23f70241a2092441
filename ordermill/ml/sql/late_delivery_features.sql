-- uses: latest_catalog_load, integer_texts, judged_orders
SELECT order_id, order_purchase_timestamp AS purchased_at,
    isodow(order_purchase_timestamp)::INTEGER AS purchase_weekday,
    (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS promised_days,
    count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
    sum(price)::DECIMAL(28, 2) AS total_price, sum(freight_value)::DECIMAL(28, 2) AS total_freight,
    sum(grams)::BIGINT AS total_weight_g, customer_state,
    count(*) FILTER (seller_state <> customer_state) AS cross_state_items, is_late
FROM shop_orders
JOIN shop_order_items USING (order_id)
LEFT JOIN judged_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_sellers USING (seller_id)
LEFT JOIN (
    SELECT product_id, max(parsed) AS grams
    FROM latest_catalog_load JOIN integer_texts ON raw = product_weight_g
    WHERE sheet_name = 'products' AND parsed > 0 GROUP BY 1
) USING (product_id)
GROUP BY ALL
