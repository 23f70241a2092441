-- The shop's orders as Bronze text.
SELECT COLUMNS(*)::VARCHAR, order_purchase_timestamp::DATE AS _business_date FROM shop_orders
