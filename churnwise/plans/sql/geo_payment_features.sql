-- Distinct cities and states of the buyer rows and mean installments in the window.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
snap AS (SELECT max(t) - INTERVAL 90 DAY AS s FROM o),
ov AS (SELECT o.order_id, o.t, b.customer_unique_id, b.customer_city, b.customer_state
       FROM o JOIN buyers b USING (customer_id) WHERE b.customer_unique_id IS NOT NULL),
w AS (SELECT ov.* FROM ov, snap WHERE ov.t >= snap.s - INTERVAL 180 DAY AND ov.t < snap.s),
pay AS (SELECT w.customer_unique_id, avg(p.payment_installments) AS ai
        FROM w JOIN (SELECT DISTINCT * FROM order_payments) p USING (order_id) GROUP BY 1)
SELECT customer_unique_id, count(DISTINCT customer_city) AS distinct_cities,
       count(DISTINCT customer_state) AS distinct_states, any_value(pay.ai) AS avg_installments
FROM w LEFT JOIN pay USING (customer_unique_id) GROUP BY customer_unique_id
