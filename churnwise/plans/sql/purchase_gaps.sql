-- Orders and mean days between successive orders before the snapshot.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
snap AS (SELECT max(t) - INTERVAL 90 DAY AS s FROM o),
ov AS (SELECT o.order_id, o.t, b.customer_unique_id, b.customer_city, b.customer_state
       FROM o JOIN buyers b USING (customer_id) WHERE b.customer_unique_id IS NOT NULL),
w AS (SELECT ov.* FROM ov, snap WHERE ov.t >= snap.s - INTERVAL 180 DAY AND ov.t < snap.s),
g AS (SELECT customer_unique_id, order_id, t,
             (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id))) / 86400000000.0 AS gap
      FROM ov, snap WHERE ov.t < snap.s)
SELECT customer_unique_id, count(*) AS orders, avg(gap) AS avg_gap_days FROM g GROUP BY 1
