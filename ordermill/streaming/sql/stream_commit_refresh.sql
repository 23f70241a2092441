-- uses: fact_order_items, shop_loads
SELECT _business_date AS business_date, _loaded_at AS loaded_at, count(order_id) AS item_count,
    sum(if(counts_as_revenue, price, 0))::DECIMAL(28, 2) AS revenue
FROM shop_loads LEFT JOIN fact_order_items facts ON facts.business_date = _business_date
WHERE age = 1
GROUP BY _business_date, _loaded_at
