-- uses: fact_order_items
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, s.seller_id IS NOT NULL AS is_registered,
    count(order_id) AS item_count, min(business_date) AS first_sale_date, max(business_date) AS last_sale_date
FROM shop_sellers s FULL JOIN (FROM fact_order_items WHERE seller_id IS NOT NULL) USING (seller_id)
GROUP BY ALL
