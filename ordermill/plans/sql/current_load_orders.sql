-- uses: shop_loads
SELECT o.* FROM bronze_orders o JOIN shop_loads USING (_business_date, _loaded_at) WHERE age = 1
