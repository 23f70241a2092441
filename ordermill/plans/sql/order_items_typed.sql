-- uses: item_copies
SELECT business_date, order_id, line AS order_item_id, product_id, seller_id,
    parsed_price AS price, parsed_freight AS freight
FROM item_copies WHERE age = 1
