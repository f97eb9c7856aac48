-- First and last purchase and the whole days between them.
WITH o AS (SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders))
SELECT min(t) AS first_purchase, max(t) AS last_purchase,
       CAST(floor((epoch_us(max(t)) - epoch_us(min(t))) / 86400000000) AS BIGINT) AS total_days
FROM o
