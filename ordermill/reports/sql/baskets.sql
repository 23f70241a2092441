-- uses: sold_items
SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS product_orders
FROM (SELECT DISTINCT order_id, product_id FROM sold_items)
