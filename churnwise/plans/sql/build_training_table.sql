-- Labelled per-person churn table as of the snapshot (latest purchase - 90 days).
WITH orders AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t
  FROM (SELECT DISTINCT * FROM shop_orders)
),
snap AS (SELECT max(t) - INTERVAL 90 DAY AS s FROM orders),
lines AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.price, l.freight_value, p.product_category_name
  FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN product_catalog p USING (product_id)
),
tx AS (
  SELECT o.order_id, o.t, b.customer_unique_id, b.customer_state,
         l.order_item_id, l.product_id, l.product_category_name, l.freight_value,
         p.payment_type, p.payment_value
  FROM orders o
  LEFT JOIN buyers b USING (customer_id)
  LEFT JOIN lines l USING (order_id)
  LEFT JOIN (SELECT DISTINCT * FROM order_payments) p USING (order_id)
),
obs AS (
  SELECT tx.* FROM tx, snap
  WHERE tx.t >= snap.s - INTERVAL 180 DAY AND tx.t < snap.s AND customer_unique_id IS NOT NULL
),
agg AS (
  SELECT customer_unique_id,
         max(t) AS last_purchase, min(t) AS first_purchase,
         count(DISTINCT order_id) AS total_orders,
         count(order_item_id) AS total_items_purchased,
         coalesce(sum(payment_value), 0) AS total_monetary,
         avg(payment_value) AS avg_order_value,
         count(DISTINCT product_id) AS num_unique_products,
         avg(freight_value) AS avg_freight_value
  FROM obs GROUP BY customer_unique_id
),
state_mode AS (
  SELECT customer_unique_id, v FROM (
    SELECT customer_unique_id, customer_state AS v,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, customer_state) AS rn
    FROM obs WHERE customer_state IS NOT NULL GROUP BY customer_unique_id, customer_state) WHERE rn = 1
),
cat_mode AS (
  SELECT customer_unique_id, v FROM (
    SELECT customer_unique_id, product_category_name AS v,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, product_category_name) AS rn
    FROM obs WHERE product_category_name IS NOT NULL GROUP BY customer_unique_id, product_category_name) WHERE rn = 1
),
pay_mode AS (
  SELECT customer_unique_id, v FROM (
    SELECT customer_unique_id, payment_type AS v,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, payment_type) AS rn
    FROM obs WHERE payment_type IS NOT NULL GROUP BY customer_unique_id, payment_type) WHERE rn = 1
),
future AS (
  SELECT DISTINCT b.customer_unique_id
  FROM orders o JOIN buyers b USING (customer_id), snap
  WHERE o.t >= snap.s AND o.t <= snap.s + INTERVAL 90 DAY AND b.customer_unique_id IS NOT NULL
)
SELECT a.customer_unique_id, a.last_purchase, a.first_purchase, a.total_orders, a.total_monetary,
       CAST(floor((epoch_us(snap.s) - epoch_us(a.last_purchase)) / 86400000000) AS BIGINT) AS Recency,
       a.total_orders AS Frequency,
       a.total_monetary AS Monetary,
       a.avg_order_value, a.total_items_purchased, a.num_unique_products, a.avg_freight_value,
       CAST(floor((epoch_us(snap.s) - epoch_us(a.first_purchase)) / 86400000000) AS BIGINT)
         AS time_since_first_purchase_days,
       CASE WHEN floor((epoch_us(snap.s) - epoch_us(a.first_purchase)) / 86400000000) <> 0
            THEN a.total_orders / (floor((epoch_us(snap.s) - epoch_us(a.first_purchase)) / 86400000000) / 30.0)
       END AS order_velocity_per_month,
       CAST(0 AS INTEGER) AS avg_review_score,
       coalesce(sm.v, 'unknown') AS customer_state,
       coalesce(cm.v, 'unknown') AS most_frequent_product_category,
       coalesce(pm.v, 'unknown') AS payment_type_mode,
       CASE WHEN f.customer_unique_id IS NULL THEN 1 ELSE 0 END AS is_churn
FROM agg a CROSS JOIN snap
LEFT JOIN state_mode sm USING (customer_unique_id)
LEFT JOIN cat_mode cm USING (customer_unique_id)
LEFT JOIN pay_mode pm USING (customer_unique_id)
LEFT JOIN future f USING (customer_unique_id)
