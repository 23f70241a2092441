-- The committed catalogs. Age 1 is the current one.
SELECT _loaded_at, rank() OVER (ORDER BY _loaded_at DESC) AS age
FROM bronze_loads
WHERE load_kind = 'catalog'
GROUP BY _loaded_at
