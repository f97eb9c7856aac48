-- People of each joining month who order again in each later month, up to the month of the latest order.
WITH orders AS (
  SELECT b.customer_unique_id AS person,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS t
  FROM (SELECT DISTINCT * FROM shop_orders) JOIN buyers b USING (customer_id)
), months AS (
  SELECT DISTINCT person, date_trunc('month', t) AS m, date_trunc('month', min(t) OVER (PARTITION BY person)) AS joined
  FROM orders WHERE t IS NOT NULL AND person IS NOT NULL
), sizes AS (
  SELECT joined, count(DISTINCT person) AS customers FROM months GROUP BY 1
), grid AS (
  SELECT joined, customers, unnest(range(0, 1 + date_diff('month', joined, (SELECT max(m) FROM months)))) AS since FROM sizes
)
SELECT strftime(g.joined, '%Y-%m') AS cohort, CAST(since AS INT) AS months_since, customers,
       count(person) AS active_customers, count(person) / customers AS retention
FROM grid g LEFT JOIN months p ON p.joined = g.joined AND date_diff('month', p.joined, p.m) = since
GROUP BY g.joined, since, customers
