-- uses: history, sold_items, sales
SELECT * FROM (
    SELECT business_date, order_id, order_item_id,
        CASE WHEN gold.price IS NULL THEN 'only in source' WHEN shop.price IS NULL THEN 'only in gold'
            ELSE 'price differs'
        END AS difference_type,
        shop.price::DECIMAL(18, 2) AS source_price, gold.price AS gold_price
    FROM sold_items shop FULL JOIN sales gold USING (business_date, order_id, order_item_id)
)
SEMI JOIN history USING (business_date)
WHERE source_price IS DISTINCT FROM gold_price
