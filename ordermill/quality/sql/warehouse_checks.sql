-- uses: silver_payments, silver_quarantine, daily_revenue_by_category
SELECT table_name, check_type, column_names, violations, violations = 0 AS passed
FROM (VALUES
    ('silver_orders', 'not_null', 'business_date', (SELECT count(*) - count(business_date) FROM silver_orders)),
    ('silver_orders', 'not_null', 'order_id', (SELECT count(*) - count(order_id) FROM silver_orders)),
    ('silver_order_items', 'not_null', 'order_id', (SELECT count(*) - count(order_id) FROM silver_order_items)),
    ('silver_order_items', 'not_null', 'product_id', (SELECT count(*) - count(product_id) FROM silver_order_items)),
    ('silver_payments', 'not_null', 'order_id', (SELECT count(*) - count(order_id) FROM silver_payments)),
    ('silver_quarantine', 'not_null', 'failure_reason',
        (SELECT count(*) - count(failure_reason) FROM silver_quarantine)),
    ('fact_order_items', 'not_null', 'business_date', (SELECT count(*) - count(business_date) FROM fact_order_items)),
    ('fact_order_items', 'not_null', 'product_id', (SELECT count(*) - count(product_id) FROM fact_order_items)),
    ('dim_product', 'not_null', 'product_id', (SELECT count(*) - count(product_id) FROM dim_product)),
    ('dim_product', 'not_null', 'product_category', (SELECT count(*) - count(product_category) FROM dim_product)),
    ('silver_orders', 'unique', 'order_id',
        (SELECT count(*) FROM (SELECT 1 FROM silver_orders GROUP BY order_id HAVING count(*) > 1))),
    ('silver_order_items', 'unique', 'order_id,order_item_id',
        (SELECT count(*) FROM (SELECT 1 FROM silver_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1))),
    ('silver_payments', 'unique', 'order_id,payment_sequential',
        (SELECT count(*) FROM
            (SELECT 1 FROM silver_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1))),
    ('fact_order_items', 'unique', 'business_date,order_id,order_item_id', (SELECT count(*) FROM (
        SELECT 1 FROM fact_order_items GROUP BY business_date, order_id, order_item_id HAVING count(*) > 1))),
    ('dim_product', 'unique', 'product_id',
        (SELECT count(*) FROM (SELECT 1 FROM dim_product GROUP BY product_id HAVING count(*) > 1))),
    ('daily_revenue_by_category', 'unique', 'business_date,product_category', (SELECT count(*) FROM (
        SELECT 1 FROM daily_revenue_by_category GROUP BY business_date, product_category HAVING count(*) > 1)))
) AS results (table_name, check_type, column_names, violations)
