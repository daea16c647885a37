-- product_revenue_ranking: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH bl AS (
  SELECT b.date, b.customer_id, b.datetime, b.order_number, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT date, customer_id, datetime, order_number, UNNEST(items) AS it FROM baskets) b
),
pl AS (
  SELECT bl.*, (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(bl.amount AS DOUBLE) AS total_cost
  FROM bl LEFT JOIN customers c ON bl.customer_id = c.customer_id LEFT JOIN products p ON bl.product_id = p.product_id
),
s AS (SELECT product_id, SUM(total_cost) AS revenue, SUM(CAST(amount AS DOUBLE)) AS units FROM pl WHERE product_id IS NOT NULL GROUP BY product_id HAVING SUM(total_cost) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue, units
FROM s ORDER BY revenue DESC, product_id LIMIT 20
