-- The simple baseline churn table: window activity, spend and later orders.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
snap AS (SELECT max(t) - INTERVAL 90 DAY AS s, max(t) AS m FROM o),
ov AS (SELECT o.order_id, o.t, b.customer_unique_id FROM o JOIN buyers b USING (customer_id)
       WHERE b.customer_unique_id IS NOT NULL),
act AS (
  SELECT ov.customer_unique_id, max(ov.t) AS last_purchase, count(DISTINCT ov.order_id) AS total_orders,
         coalesce(sum(l.price), 0) AS monetary
  FROM ov LEFT JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id), snap
  WHERE ov.t >= snap.s - INTERVAL 180 DAY AND ov.t < snap.s GROUP BY 1
),
fut AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS future_orders FROM ov, snap
  WHERE ov.t >= snap.s AND ov.t <= snap.m GROUP BY 1
)
SELECT a.customer_unique_id, a.last_purchase, a.total_orders, a.monetary,
       coalesce(f.future_orders, 0) AS future_orders,
       CAST(CASE WHEN a.total_orders > 0 AND coalesce(f.future_orders, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_churn
FROM act a LEFT JOIN fut f USING (customer_unique_id)
