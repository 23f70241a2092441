-- uses: order_verdicts
WITH versions AS (
    SELECT business_date, order_id, age, order_status,
        to_json([customer_id, order_status, purchased_at::TEXT, estimated_delivery_at::TEXT, delivered_at::TEXT])
            AS content
    FROM order_verdicts
    WHERE failure_reason IS NULL AND business_date IN (SELECT _business_date FROM shop_loads WHERE age = 2)
)
SELECT business_date, order_id,
    CASE WHEN older.age IS NULL THEN 'inserted' WHEN newer.age IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
    older.order_status AS old_status, newer.order_status AS new_status
FROM (FROM versions WHERE age = 2) older FULL JOIN (FROM versions WHERE age = 1) newer USING (business_date, order_id)
WHERE older.content IS DISTINCT FROM newer.content
