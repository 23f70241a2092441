-- uses: order_verdicts
-- Each order id of each committed load, with its status if a copy of it was accepted.
SELECT _business_date, _loaded_at, order_id, true AS has_parent,
    max(order_status) FILTER (failure_reason IS NULL) AS order_status
FROM order_verdicts
GROUP BY ALL
