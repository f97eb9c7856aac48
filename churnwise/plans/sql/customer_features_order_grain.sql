-- Model features with each order, line and payment counted once, as of 2023-07-01.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
snap AS (SELECT TIMESTAMP '2023-07-01 00:00:00' AS s),
ow AS (SELECT o.order_id, o.t, b.customer_unique_id, b.customer_state FROM o JOIN buyers b USING (customer_id), snap
       WHERE b.customer_unique_id IS NOT NULL AND o.t >= snap.s - INTERVAL 180 DAY AND o.t < snap.s),
lw AS (SELECT ow.customer_unique_id, l.*, p.product_category_name
       FROM ow JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id)
       LEFT JOIN product_catalog p USING (product_id)),
pw AS (SELECT ow.customer_unique_id, p.* FROM ow JOIN (SELECT DISTINCT * FROM order_payments) p USING (order_id)),
po AS (SELECT customer_unique_id, order_id, sum(payment_value) AS ov FROM pw GROUP BY 1, 2),
a AS (SELECT customer_unique_id, max(t) AS last_purchase, min(t) AS first_purchase, count(*) AS total_orders
      FROM ow GROUP BY 1),
sm AS (SELECT customer_unique_id, v FROM (SELECT customer_unique_id, customer_state AS v,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, customer_state) AS rn
       FROM ow WHERE customer_state IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
cm AS (SELECT customer_unique_id, v FROM (SELECT customer_unique_id, product_category_name AS v,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, product_category_name) AS rn
       FROM lw WHERE product_category_name IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
pm AS (SELECT customer_unique_id, v FROM (SELECT customer_unique_id, payment_type AS v,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, payment_type) AS rn
       FROM pw WHERE payment_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
la AS (SELECT customer_unique_id, count(order_item_id) AS items, count(DISTINCT product_id) AS products,
       avg(freight_value) AS freight FROM lw GROUP BY 1),
pa AS (SELECT customer_unique_id, sum(payment_value) AS money FROM pw GROUP BY 1),
va AS (SELECT customer_unique_id, avg(ov) AS aov FROM po GROUP BY 1),
d AS (SELECT a.*, CAST(floor((epoch_us(snap.s) - epoch_us(a.last_purchase)) / 86400000000) AS BIGINT) AS rec,
       CAST(floor((epoch_us(snap.s) - epoch_us(a.first_purchase)) / 86400000000) AS BIGINT) AS ten FROM a, snap)
SELECT d.customer_unique_id, d.rec AS Recency, d.total_orders AS Frequency, coalesce(pa.money, 0) AS Monetary,
       va.aov AS avg_order_value, coalesce(la.items, 0) AS total_items_purchased,
       coalesce(la.products, 0) AS num_unique_products, la.freight AS avg_freight_value,
       d.ten AS time_since_first_purchase_days,
       CASE WHEN d.ten <> 0 THEN d.total_orders / (d.ten / 30.0) END AS order_velocity_per_month,
       CAST(0 AS INTEGER) AS avg_review_score,
       coalesce(sm.v, 'unknown') AS customer_state, coalesce(cm.v, 'unknown') AS most_frequent_product_category,
       coalesce(pm.v, 'unknown') AS payment_type_mode
FROM d LEFT JOIN la USING (customer_unique_id) LEFT JOIN pa USING (customer_unique_id)
LEFT JOIN va USING (customer_unique_id) LEFT JOIN sm USING (customer_unique_id)
LEFT JOIN cm USING (customer_unique_id) LEFT JOIN pm USING (customer_unique_id)
