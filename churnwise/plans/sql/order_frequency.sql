-- People per order count, for the ten smallest order counts.
WITH ov AS (SELECT o.order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t, b.customer_unique_id, b.customer_state FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b USING (customer_id)),
per AS (SELECT customer_unique_id, count(*) AS n FROM ov WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT n AS order_count, count(*) AS customers FROM per GROUP BY n ORDER BY n LIMIT 10
