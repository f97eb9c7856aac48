-- The person whose latest purchase is the oldest.
WITH orders AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
lines AS (SELECT l.order_id, l.order_item_id, l.product_id, l.price, l.freight_value, p.product_category_name
  FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN product_catalog p USING (product_id)),
tx AS (SELECT o.order_id, o.t AS order_purchase_timestamp, o.customer_id, b.customer_unique_id, b.customer_state,
  l.product_id, l.product_category_name, l.order_item_id, l.price, l.freight_value, p.payment_type, p.payment_value
  FROM orders o LEFT JOIN buyers b USING (customer_id) LEFT JOIN lines l USING (order_id)
  LEFT JOIN (SELECT DISTINCT * FROM order_payments) p USING (order_id))
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase
FROM tx WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 2, 1 LIMIT 1
