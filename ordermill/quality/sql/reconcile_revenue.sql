-- uses: reconcile_by_date
SELECT sum(source_revenue)::DECIMAL(28, 2) AS source_revenue, sum(gold_revenue)::DECIMAL(28, 2) AS gold_revenue,
    sum(quarantined_rows)::BIGINT AS quarantined_rows, sum(difference) = 0 AS matches
FROM reconcile_by_date
