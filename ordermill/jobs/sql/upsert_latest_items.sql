-- uses: item_copies
SELECT order_id, line AS order_item_id, business_date, product_id, seller_id,
    parsed_price AS price, parsed_freight AS freight,
    min(_loaded_at) OVER (PARTITION BY order_id, line) AS first_loaded_at, _loaded_at AS loaded_at
FROM item_copies i
WHERE occurrence IS NOT NULL AND product_id IS NOT NULL AND amount_failure IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id, line ORDER BY _loaded_at DESC, business_date DESC, occurrence) = 1
