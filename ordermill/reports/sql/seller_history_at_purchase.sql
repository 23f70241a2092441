-- uses: judged_orders
WITH order_sellers AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp
    FROM shop_order_items JOIN shop_orders USING (order_id)
)
SELECT sale.order_id, sale.seller_id, count(is_late) AS prior_deliveries, count(*) FILTER (is_late) AS prior_late,
    avg(is_late::INTEGER) AS prior_late_rate, max(delivered_at) AS last_delivery_at
FROM order_sellers sale
LEFT JOIN (FROM order_sellers JOIN judged_orders USING (order_id)) past
    ON past.seller_id = sale.seller_id AND past.order_id <> sale.order_id
    AND delivered_at < sale.order_purchase_timestamp
GROUP BY ALL
