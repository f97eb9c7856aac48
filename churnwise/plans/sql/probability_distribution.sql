-- Served ok predictions per 20% probability band, every band present.
WITH p AS (SELECT churn_probability AS x FROM (SELECT DISTINCT * FROM prediction_log) WHERE status = 'ok'),
b AS (SELECT * FROM (VALUES (0, '0-20%', 0.0, 0.2), (1, '20-40%', 0.2, 0.4), (2, '40-60%', 0.4, 0.6),
                            (3, '60-80%', 0.6, 0.8), (4, '80-100%', 0.8, 1.0)) v(i, band, lo, hi))
SELECT band, (SELECT count(*) FROM p WHERE x >= lo AND (x < hi OR (i = 4 AND x <= 1.0))) AS predictions
FROM b ORDER BY band
