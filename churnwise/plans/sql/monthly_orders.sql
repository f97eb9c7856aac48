-- Orders per calendar month of purchase.
WITH o AS (SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders))
SELECT strftime(t, '%Y-%m') AS year_month, count(*) AS orders
FROM o WHERE t IS NOT NULL GROUP BY 1 ORDER BY 1
