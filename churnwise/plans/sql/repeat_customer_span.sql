-- Whole days from first to last purchase for people with more than one timed order.
WITH ov AS (SELECT o.order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t, b.customer_unique_id, b.customer_state FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b USING (customer_id))
SELECT customer_unique_id, count(*) AS orders, min(t) AS first_purchase, max(t) AS last_purchase,
       CAST(floor((epoch_us(max(t)) - epoch_us(min(t))) / 86400000000) AS BIGINT) AS days_between
FROM ov WHERE customer_unique_id IS NOT NULL AND t IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
