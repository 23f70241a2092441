-- Every text in a time column that parses, with its value cut to seconds.
SELECT * FROM (
    SELECT DISTINCT raw,
        CASE WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
            THEN try_cast(left(raw, 19) AS TIMESTAMP)
        END AS parsed
    FROM (
        SELECT unnest([order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date]) AS raw
        FROM bronze_orders
    )
)
WHERE year(parsed) >= 1
