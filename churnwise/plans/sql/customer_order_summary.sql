-- Total orders, distinct people and mean orders per person.
WITH ov AS (SELECT o.order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t, b.customer_unique_id, b.customer_state FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b USING (customer_id))
SELECT count(*) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       count(*) / count(DISTINCT customer_unique_id) AS avg_orders_per_customer
FROM ov
