-- The ten states with the most orders and the number of distinct states.
WITH ov AS (SELECT o.order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t, b.customer_unique_id, b.customer_state FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b USING (customer_id)),
c AS (SELECT customer_state, count(*) AS orders FROM ov WHERE customer_state IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_state) AS INTEGER) AS state_rank,
       customer_state, orders, (SELECT count(*) FROM c) AS distinct_states
FROM c ORDER BY orders DESC, customer_state LIMIT 10
