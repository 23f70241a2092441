-- uses: order_verdicts, item_verdicts, payment_verdicts
-- Every row of every committed load, of all three entities.
SELECT business_date, 'order' AS entity, coalesce(order_id, '(missing)') AS record_key, failure_reason,
    _loaded_at AS loaded_at, age, seniority
FROM order_verdicts
UNION ALL
SELECT business_date, 'order_item', coalesce(order_id, '?') || '/' || coalesce(order_item_id, '?'), failure_reason,
    _loaded_at, age, seniority
FROM item_verdicts
UNION ALL
SELECT business_date, 'payment', coalesce(order_id, '?') || '/' || coalesce(payment_sequential, '?'), failure_reason,
    _loaded_at, age, seniority
FROM payment_verdicts
