-- Interface risk band, verdict and action of each served ok prediction.
SELECT prediction_id, customer_unique_id, churn_probability,
       CASE WHEN churn_probability > 0.7 THEN 'High' WHEN churn_probability > 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level,
       CASE WHEN prediction = 1 THEN 'Will Churn' ELSE 'Will Stay' END AS prediction_label,
       CASE WHEN prediction = 1 THEN 'retention' ELSE 'loyalty' END AS action
FROM (SELECT DISTINCT * FROM prediction_log) WHERE status = 'ok'
