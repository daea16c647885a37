-- daily_sales_summary: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH bl AS (
  SELECT b.date, b.customer_id, b.datetime, b.order_number, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT date, customer_id, datetime, order_number, UNNEST(items) AS it FROM baskets) b
),
pl AS (
  SELECT bl.*, (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(bl.amount AS DOUBLE) AS total_cost
  FROM bl LEFT JOIN customers c ON bl.customer_id = c.customer_id LEFT JOIN products p ON bl.product_id = p.product_id
),
b AS (SELECT date, COUNT(*) AS baskets FROM baskets GROUP BY date),
l AS (SELECT date, COUNT(*) AS lines, SUM(CAST(amount AS DOUBLE)) AS units FROM bl GROUP BY date),
r AS (SELECT date, SUM(total_cost) AS revenue FROM pl GROUP BY date)
SELECT b.date, b.baskets, COALESCE(l.lines, 0) AS lines, l.units, r.revenue
FROM b LEFT JOIN l ON b.date = l.date LEFT JOIN r ON b.date = r.date
