-- uses: bronze_load_inventory, backfill_date_range
SELECT *
FROM (
    SELECT business_date, CASE
        WHEN count(*) FILTER (state = 'current') = 0 THEN 'never committed'
        WHEN arg_max(state, loaded_at) = 'uncommitted' THEN 'unfinished reload'
    END AS reason
    FROM history LEFT JOIN bronze_load_inventory USING (business_date)
    GROUP BY business_date
)
JOIN backfill_date_range USING (business_date)
WHERE reason IS NOT NULL
