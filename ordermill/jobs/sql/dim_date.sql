SELECT day::DATE AS calendar_date, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    dayofmonth(day)::INTEGER AS day_of_month, isodow(day)::INTEGER AS day_of_week,
    dayname(day) IN ('Saturday', 'Sunday') AS is_weekend
FROM (
    SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY)) AS day
    FROM (SELECT year(_business_date) AS y FROM bronze_loads WHERE load_kind = 'shop' UNION ALL VALUES (2016), (2018))
)
