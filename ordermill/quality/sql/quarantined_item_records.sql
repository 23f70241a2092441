-- uses: silver_quarantine
SELECT business_date, record_key, failure_reasons, reject_count, i.* EXCLUDE (_business_date, _loaded_at)
FROM (
    SELECT business_date, loaded_at, record_key, count(*) AS reject_count,
        string_agg(DISTINCT failure_reason, ',' ORDER BY failure_reason) AS failure_reasons
    FROM silver_quarantine WHERE entity = 'order_item' GROUP BY ALL
)
JOIN bronze_order_items i ON _business_date = business_date AND _loaded_at = loaded_at
    AND coalesce(order_id, '?') || '/' || coalesce(order_item_id, '?') = record_key
