-- uses: history, shop_loads, catalog_loads
SELECT business_date, _loaded_at AS shop_loaded_at, (SELECT max(_loaded_at) FROM catalog_loads) AS catalog_loaded_at,
    _loaded_at IS NOT NULL AND EXISTS (FROM catalog_loads) AS ready
FROM history LEFT JOIN shop_loads ON _business_date = business_date AND age = 1
