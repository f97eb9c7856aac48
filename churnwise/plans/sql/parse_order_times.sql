-- Purchase-time text and its parsed timestamp, one row per order.
SELECT order_id, order_purchase_timestamp AS purchase_text,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase_time
FROM (SELECT DISTINCT * FROM shop_orders)
