-- Weekly live precision, recall and predicted churn rate with alert flags.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
po AS (SELECT b.customer_unique_id, o.t FROM o JOIN buyers b USING (customer_id) WHERE o.t IS NOT NULL),
m AS (SELECT max(t) AS mt FROM o),
s AS (
  SELECT l.*, CASE WHEN EXISTS (SELECT 1 FROM po WHERE po.customer_unique_id = l.customer_unique_id
                                AND po.t >= l.logged_at AND po.t <= l.logged_at + INTERVAL 90 DAY) THEN 0 ELSE 1 END AS label
  FROM (SELECT DISTINCT * FROM prediction_log) l, m
  WHERE l.status = 'ok' AND l.logged_at <= m.mt - INTERVAL 90 DAY
),
w AS (SELECT CAST(date_trunc('week', logged_at) AS DATE) AS week, count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             avg(prediction) AS churn_rate FROM s GROUP BY 1),
x AS (SELECT w.week, w.rows, CASE WHEN w.tp + w.fp > 0 THEN w.tp / (w.tp + w.fp) ELSE 0 END AS precision,
             CASE WHEN w.tp + w.fn > 0 THEN w.tp / (w.tp + w.fn) ELSE 0 END AS recall, w.churn_rate,
             CASE WHEN p.churn_rate IS NOT NULL AND p.churn_rate <> 0 THEN w.churn_rate / p.churn_rate - 1 END AS change
      FROM w LEFT JOIN w p ON p.week = w.week - INTERVAL 7 DAY)
SELECT week, rows, precision, recall, churn_rate, change, precision < 0.75 AS precision_alert,
       recall < 0.70 AS recall_alert, coalesce(abs(change) > 0.10, false) AS churn_rate_alert
FROM x ORDER BY week
