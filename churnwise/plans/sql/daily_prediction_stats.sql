-- Daily volume, ok rows, mean probability, interpolated latency percentiles and error rate.
SELECT CAST(logged_at AS DATE) AS day, count(*) AS predictions,
       count(*) FILTER (WHERE status = 'ok') AS ok_predictions,
       avg(churn_probability) AS avg_churn_probability,
       quantile_cont(inference_time_ms, 0.5) AS latency_p50,
       quantile_cont(inference_time_ms, 0.95) AS latency_p95,
       quantile_cont(inference_time_ms, 0.99) AS latency_p99,
       count(*) FILTER (WHERE status <> 'ok') / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY 1 ORDER BY 1
