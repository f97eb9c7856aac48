-- Pearson correlation of every ordered pair of numeric features.
WITH tt AS (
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

),
x AS (
SELECT 'Recency' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN Recency END) > 0 THEN corr(Recency, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN Frequency END) > 0 THEN corr(Recency, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN Monetary END) > 0 THEN corr(Recency, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN avg_order_value END) > 0 THEN corr(Recency, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(Recency, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN num_unique_products END) > 0 THEN corr(Recency, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(Recency, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(Recency, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(Recency, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'Recency' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Recency IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN Recency END) > 0 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN avg_review_score END) > 0 THEN corr(Recency, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN Recency END) > 0 THEN corr(Frequency, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN Frequency END) > 0 THEN corr(Frequency, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN Monetary END) > 0 THEN corr(Frequency, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN avg_order_value END) > 0 THEN corr(Frequency, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(Frequency, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN num_unique_products END) > 0 THEN corr(Frequency, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(Frequency, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(Frequency, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(Frequency, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'Frequency' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Frequency IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN Frequency END) > 0 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN avg_review_score END) > 0 THEN corr(Frequency, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN Recency END) > 0 THEN corr(Monetary, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN Frequency END) > 0 THEN corr(Monetary, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN Monetary END) > 0 THEN corr(Monetary, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN avg_order_value END) > 0 THEN corr(Monetary, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(Monetary, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN num_unique_products END) > 0 THEN corr(Monetary, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(Monetary, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(Monetary, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(Monetary, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'Monetary' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Monetary IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN Monetary END) > 0 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN avg_review_score END) > 0 THEN corr(Monetary, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN Recency END) > 0 THEN corr(avg_order_value, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN Frequency END) > 0 THEN corr(avg_order_value, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN Monetary END) > 0 THEN corr(avg_order_value, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN avg_order_value END) > 0 THEN corr(avg_order_value, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(avg_order_value, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN num_unique_products END) > 0 THEN corr(avg_order_value, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(avg_order_value, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(avg_order_value, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(avg_order_value, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'avg_order_value' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_order_value IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN avg_order_value END) > 0 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN avg_review_score END) > 0 THEN corr(avg_order_value, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN Recency END) > 0 THEN corr(total_items_purchased, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN Frequency END) > 0 THEN corr(total_items_purchased, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN Monetary END) > 0 THEN corr(total_items_purchased, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN avg_order_value END) > 0 THEN corr(total_items_purchased, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(total_items_purchased, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN num_unique_products END) > 0 THEN corr(total_items_purchased, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(total_items_purchased, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(total_items_purchased, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(total_items_purchased, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'total_items_purchased' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE total_items_purchased IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN total_items_purchased END) > 0 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN avg_review_score END) > 0 THEN corr(total_items_purchased, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN Recency END) > 0 THEN corr(num_unique_products, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN Frequency END) > 0 THEN corr(num_unique_products, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN Monetary END) > 0 THEN corr(num_unique_products, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN avg_order_value END) > 0 THEN corr(num_unique_products, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(num_unique_products, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN num_unique_products END) > 0 THEN corr(num_unique_products, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(num_unique_products, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(num_unique_products, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(num_unique_products, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'num_unique_products' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE num_unique_products IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN num_unique_products END) > 0 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN avg_review_score END) > 0 THEN corr(num_unique_products, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN Recency END) > 0 THEN corr(avg_freight_value, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN Frequency END) > 0 THEN corr(avg_freight_value, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN Monetary END) > 0 THEN corr(avg_freight_value, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN avg_order_value END) > 0 THEN corr(avg_freight_value, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(avg_freight_value, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN num_unique_products END) > 0 THEN corr(avg_freight_value, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(avg_freight_value, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(avg_freight_value, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(avg_freight_value, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'avg_freight_value' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_freight_value IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN avg_freight_value END) > 0 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN avg_review_score END) > 0 THEN corr(avg_freight_value, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN Recency END) > 0 THEN corr(time_since_first_purchase_days, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN Frequency END) > 0 THEN corr(time_since_first_purchase_days, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN Monetary END) > 0 THEN corr(time_since_first_purchase_days, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN avg_order_value END) > 0 THEN corr(time_since_first_purchase_days, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(time_since_first_purchase_days, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN num_unique_products END) > 0 THEN corr(time_since_first_purchase_days, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(time_since_first_purchase_days, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(time_since_first_purchase_days, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(time_since_first_purchase_days, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'time_since_first_purchase_days' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE time_since_first_purchase_days IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN time_since_first_purchase_days END) > 0 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN avg_review_score END) > 0 THEN corr(time_since_first_purchase_days, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN Recency END) > 0 THEN corr(order_velocity_per_month, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN Frequency END) > 0 THEN corr(order_velocity_per_month, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN Monetary END) > 0 THEN corr(order_velocity_per_month, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN avg_order_value END) > 0 THEN corr(order_velocity_per_month, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(order_velocity_per_month, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN num_unique_products END) > 0 THEN corr(order_velocity_per_month, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(order_velocity_per_month, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(order_velocity_per_month, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(order_velocity_per_month, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'order_velocity_per_month' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE order_velocity_per_month IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN order_velocity_per_month END) > 0 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN avg_review_score END) > 0 THEN corr(order_velocity_per_month, avg_review_score) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'Recency' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND Recency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Recency IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN Recency END) > 0 THEN corr(avg_review_score, Recency) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'Frequency' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND Frequency IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Frequency IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN Frequency END) > 0 THEN corr(avg_review_score, Frequency) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'Monetary' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND Monetary IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN Monetary IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN Monetary END) > 0 THEN corr(avg_review_score, Monetary) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'avg_order_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND avg_order_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_order_value IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN avg_order_value END) > 0 THEN corr(avg_review_score, avg_order_value) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'total_items_purchased' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND total_items_purchased IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN total_items_purchased IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN total_items_purchased END) > 0 THEN corr(avg_review_score, total_items_purchased) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'num_unique_products' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND num_unique_products IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN num_unique_products IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN num_unique_products END) > 0 THEN corr(avg_review_score, num_unique_products) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'avg_freight_value' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND avg_freight_value IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_freight_value IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN avg_freight_value END) > 0 THEN corr(avg_review_score, avg_freight_value) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'time_since_first_purchase_days' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND time_since_first_purchase_days IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN time_since_first_purchase_days IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN time_since_first_purchase_days END) > 0 THEN corr(avg_review_score, time_since_first_purchase_days) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'order_velocity_per_month' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND order_velocity_per_month IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN order_velocity_per_month IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN order_velocity_per_month END) > 0 THEN corr(avg_review_score, order_velocity_per_month) END AS correlation FROM tt
UNION ALL
SELECT 'avg_review_score' AS feature_a, 'avg_review_score' AS feature_b, CASE WHEN count(*) FILTER (WHERE avg_review_score IS NOT NULL AND avg_review_score IS NOT NULL) >= 2 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN avg_review_score END) > 0 AND stddev_pop(CASE WHEN avg_review_score IS NOT NULL THEN avg_review_score END) > 0 THEN corr(avg_review_score, avg_review_score) END AS correlation FROM tt)
SELECT * FROM x
