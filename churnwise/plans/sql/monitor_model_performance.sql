-- Live metrics of served predictions (labels from later orders) against the published baseline.
WITH o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM (SELECT DISTINCT * FROM shop_orders)),
po AS (SELECT b.customer_unique_id, o.t FROM o JOIN buyers b USING (customer_id) WHERE o.t IS NOT NULL),
m AS (SELECT max(t) AS mt FROM o),
s AS (
  SELECT l.*, CASE WHEN EXISTS (SELECT 1 FROM po WHERE po.customer_unique_id = l.customer_unique_id
                                AND po.t >= l.logged_at AND po.t <= l.logged_at + INTERVAL 90 DAY) THEN 0 ELSE 1 END AS label
  FROM (SELECT DISTINCT * FROM prediction_log) l, m
  WHERE l.status = 'ok' AND l.logged_at <= m.mt - INTERVAL 90 DAY
),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM s),
k AS (SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c),
pos AS (SELECT churn_probability AS x FROM s WHERE label = 1 AND churn_probability IS NOT NULL),
neg AS (SELECT churn_probability AS x FROM s WHERE label = 0 AND churn_probability IS NOT NULL),
auc AS (SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN p.x > n.x THEN 1.0 WHEN p.x = n.x THEN 0.5 ELSE 0 END) FROM pos p, neg n)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS v),
cur AS (
  SELECT 'accuracy' AS metric, accuracy AS v, 0.873 AS b, 1 AS o FROM k
  UNION ALL SELECT 'precision', precision, 0.845, 2 FROM k
  UNION ALL SELECT 'recall', recall, 0.792, 3 FROM k
  UNION ALL SELECT 'f1', CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END, 0.817, 4 FROM k
  UNION ALL SELECT 'roc_auc', v, NULL, 5 FROM auc
)
SELECT metric, CAST(v AS DOUBLE) AS current_value, CAST(b AS DOUBLE) AS baseline_value, b - v AS value_drop,
       coalesce(b - v > 0.05, false) AS alert,
       CASE WHEN b - v > 0.1 THEN 'high' WHEN b - v > 0.05 THEN 'medium' END AS severity
FROM cur ORDER BY o
