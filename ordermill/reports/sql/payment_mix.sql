-- uses: silver_payments
SELECT month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
    sum(payment_value)::DECIMAL(28, 2) AS total_value,
    sum(payment_value) / nullif(sum(sum(payment_value)) OVER (PARTITION BY month), 0) AS value_share,
    avg(payment_installments) AS mean_installments
FROM (SELECT *, date_trunc('month', business_date)::DATE AS month FROM silver_payments)
GROUP BY month, payment_type
