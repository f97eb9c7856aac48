-- Distinct categories, mean price and expensive-to-cheap line ratio in the window.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
snap AS (SELECT max(t) - INTERVAL 90 DAY AS s FROM o),
ov AS (SELECT o.order_id, o.t, b.customer_unique_id, b.customer_city, b.customer_state
       FROM o JOIN buyers b USING (customer_id) WHERE b.customer_unique_id IS NOT NULL),
w AS (SELECT ov.* FROM ov, snap WHERE ov.t >= snap.s - INTERVAL 180 DAY AND ov.t < snap.s),
l AS (SELECT w.customer_unique_id, li.price, p.product_category_name
      FROM w JOIN (SELECT DISTINCT * FROM order_lines) li USING (order_id) LEFT JOIN product_catalog p USING (product_id)),
m AS (SELECT median(price) AS m FROM l),
per AS (SELECT customer_unique_id, count(DISTINCT product_category_name) AS dc, avg(price) AS ap,
               count(*) FILTER (WHERE price > m.m) AS ex, count(*) FILTER (WHERE price <= m.m) AS ch FROM l, m GROUP BY 1)
SELECT p.customer_unique_id, coalesce(per.dc, 0) AS distinct_categories, per.ap AS avg_price,
       CASE WHEN per.ch > 0 THEN per.ex / per.ch END AS expensive_cheap_ratio
FROM (SELECT DISTINCT customer_unique_id FROM w) p LEFT JOIN per USING (customer_unique_id)
