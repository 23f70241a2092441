-- The committed shop loads. Age 1 is a date's current load and seniority 1 its first.
SELECT _business_date, _loaded_at,
    rank() OVER (PARTITION BY _business_date ORDER BY _loaded_at DESC) AS age,
    rank() OVER (PARTITION BY _business_date ORDER BY _loaded_at) AS seniority
FROM bronze_loads
WHERE load_kind = 'shop' AND _business_date IS NOT NULL
GROUP BY _business_date, _loaded_at
