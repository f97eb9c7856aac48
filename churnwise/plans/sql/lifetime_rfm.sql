-- Recency, frequency and money (price + freight) over all history up to the snapshot.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
snap AS (SELECT max(t) - INTERVAL 90 DAY AS s FROM o),
rows AS (
  SELECT o.order_id, o.t, b.customer_unique_id, l.price + l.freight_value AS pv
  FROM o LEFT JOIN buyers b USING (customer_id)
  LEFT JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id), snap
  WHERE o.t <= snap.s AND b.customer_unique_id IS NOT NULL
)
SELECT customer_unique_id,
       CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(t))) / 86400000000) AS BIGINT) AS Recency,
       count(DISTINCT order_id) AS Frequency, coalesce(sum(pv), 0) AS Monetary
FROM rows GROUP BY 1
