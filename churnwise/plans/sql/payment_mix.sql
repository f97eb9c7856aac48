-- Payments and share per payment type.
WITH p AS (SELECT * FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_type IS NOT NULL)
SELECT payment_type, count(*) AS payments, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY 1 ORDER BY 1
