-- Churn risk of served ok predictions per served customer state.
SELECT features.customer_state AS customer_state, count(*) AS predictions,
       avg(churn_probability) AS avg_churn_probability, avg(prediction) AS predicted_churn_rate,
       count(*) FILTER (WHERE churn_probability > 0.7) AS high_risk
FROM (SELECT DISTINCT * FROM prediction_log) WHERE status = 'ok' GROUP BY 1
