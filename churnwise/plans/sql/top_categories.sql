-- The fifteen categories with the most order lines, with distinct and missing counts.
WITH iv AS (
  SELECT p.product_category_name
  FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN product_catalog p USING (product_id)
),
c AS (SELECT product_category_name, count(*) AS lines FROM iv WHERE product_category_name IS NOT NULL GROUP BY 1),
m AS (SELECT count(*) FILTER (WHERE product_category_name IS NULL) AS missing_lines, count(*) AS all_lines FROM iv)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_category_name) AS INTEGER) AS category_rank,
       product_category_name, lines, (SELECT count(*) FROM c) AS distinct_categories,
       m.missing_lines, 100.0 * m.missing_lines / m.all_lines AS missing_pct
FROM c, m ORDER BY lines DESC, product_category_name LIMIT 15
