-- Fifty equal-width bins per column over [min, max], every bin present.
WITH vals AS (
  SELECT 'payment_value' AS column_name, payment_value AS v FROM (SELECT DISTINCT * FROM order_payments)
  UNION ALL SELECT 'price', price FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT 'freight_value', freight_value FROM (SELECT DISTINCT * FROM order_lines)
),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM vals WHERE v IS NOT NULL GROUP BY 1),
grid AS (SELECT r.*, b.bin FROM r, range(50) b(bin)),
bounds AS (
  SELECT column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
         CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 50) END AS lower,
         CASE WHEN hi = lo THEN lo ELSE lo + (bin + 1) * ((hi - lo) / 50) END AS upper
  FROM grid
)
SELECT b.column_name, b.bin, b.lower, b.upper,
       (SELECT count(*) FROM vals v WHERE v.column_name = b.column_name AND v.v IS NOT NULL AND
          CASE WHEN b.hi = b.lo THEN b.bin = 0
               WHEN b.bin = 49 THEN v.v >= b.lower
               WHEN b.bin = 0 THEN v.v < b.upper
               ELSE v.v >= b.lower AND v.v < b.upper END) AS count
FROM bounds b
