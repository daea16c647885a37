-- customer_order_history: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH bl AS (
  SELECT b.date, b.customer_id, b.datetime, b.order_number, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT date, customer_id, datetime, order_number, UNNEST(items) AS it FROM baskets) b
),
pl AS (
  SELECT bl.*, (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(bl.amount AS DOUBLE) AS total_cost
  FROM bl LEFT JOIN customers c ON bl.customer_id = c.customer_id LEFT JOIN products p ON bl.product_id = p.product_id
),
b AS (SELECT customer_id, COUNT(*) AS baskets, COUNT(DISTINCT order_number) AS orders, MIN(date) AS first_date, MAX(date) AS last_date
      FROM baskets WHERE customer_id IS NOT NULL GROUP BY customer_id),
u AS (SELECT customer_id, SUM(CAST(amount AS DOUBLE)) AS units FROM bl GROUP BY customer_id),
s AS (SELECT customer_id, SUM(total_cost) AS spend FROM pl GROUP BY customer_id)
SELECT b.customer_id, b.baskets, b.orders, b.first_date, b.last_date, u.units, s.spend
FROM b LEFT JOIN u ON b.customer_id = u.customer_id LEFT JOIN s ON b.customer_id = s.customer_id
