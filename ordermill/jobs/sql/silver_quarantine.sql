-- uses: row_verdicts
SELECT business_date, entity, record_key, failure_reason, loaded_at
FROM row_verdicts WHERE age = 1 AND failure_reason IS NOT NULL
