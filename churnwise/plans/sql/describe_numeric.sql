-- Count, mean, sample std, min, interpolated quartiles and max of four numeric columns.
WITH ov AS (SELECT o.order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t, b.customer_unique_id, b.customer_state FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b USING (customer_id)),
span AS (
  SELECT CAST(floor((epoch_us(max(t)) - epoch_us(min(t))) / 86400000000) AS DOUBLE) AS v
  FROM ov WHERE customer_unique_id IS NOT NULL AND t IS NOT NULL
  GROUP BY customer_unique_id HAVING count(*) > 1
),
vals AS (
  SELECT 'payment_value' AS column_name, payment_value AS v FROM (SELECT DISTINCT * FROM order_payments)
  UNION ALL SELECT 'price', price FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT 'freight_value', freight_value FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT 'days_between', v FROM span
)
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM vals WHERE v IS NOT NULL GROUP BY column_name
