-- uses: shop_loads, parent_orders, integer_texts, money_texts
-- The item rows of every committed load, ranked. The failures are those before and after the catalog lookup.
SELECT *, coalesce(
    if(order_id IS NULL, 'missing order_id', NULL),
    if(line IS NULL, 'invalid order_item_id', NULL),
    if(occurrence > 1, 'duplicate order item', NULL),
    if(has_parent, NULL, 'unknown order'),
    if(order_status IS NULL, 'parent order quarantined', NULL),
    if(product_id IS NULL, 'missing product_id', NULL)
) AS identity_failure
FROM (
    SELECT *, if(order_id IS NULL OR line IS NULL, NULL, row_number() OVER (
        PARTITION BY _business_date, _loaded_at, order_id, line
        ORDER BY product_id IS NULL OR amount_failure IS NOT NULL,
            product_id, price, freight_value, seller_id, shipping_limit_date, order_item_id
    ))::INTEGER AS occurrence
    FROM (
        SELECT i.*, _business_date AS business_date, age, seniority, has_parent, order_status,
            n.parsed AS line, p.parsed AS parsed_price, f.parsed AS parsed_freight,
            coalesce(
                if(p.parsed >= 0, NULL, if(p.parsed < 0, 'negative price', 'invalid price')),
                if(f.parsed >= 0, NULL, if(f.parsed < 0, 'negative freight_value', 'invalid freight_value'))
            ) AS amount_failure
        FROM bronze_order_items i
        JOIN shop_loads USING (_business_date, _loaded_at)
        LEFT JOIN parent_orders USING (_business_date, _loaded_at, order_id)
        LEFT JOIN integer_texts n ON n.raw = order_item_id
        LEFT JOIN money_texts p ON p.raw = price
        LEFT JOIN money_texts f ON f.raw = freight_value
    )
)
