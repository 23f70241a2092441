-- uses: row_verdicts
WITH daily AS (
    SELECT business_date, date_trunc('month', business_date)::DATE AS month, entity, failure_reason, count(*) AS n
    FROM row_verdicts WHERE age = 1 GROUP BY ALL
)
SELECT month, entity, failure_reason, sum(n)::BIGINT AS rejected_rows, count(*) AS affected_dates,
    sum(n) / sum(sum(n)) OVER (PARTITION BY month, entity) AS reject_share,
    first(business_date ORDER BY n DESC, business_date) AS worst_date
FROM daily
GROUP BY month, entity, failure_reason
QUALIFY failure_reason IS NOT NULL
