-- customer_monthly_spend: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH bl AS (
  SELECT b.date, b.customer_id, b.datetime, b.order_number, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT date, customer_id, datetime, order_number, UNNEST(items) AS it FROM baskets) b
),
pl AS (
  SELECT bl.*, (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(bl.amount AS DOUBLE) AS total_cost
  FROM bl LEFT JOIN customers c ON bl.customer_id = c.customer_id LEFT JOIN products p ON bl.product_id = p.product_id
),
b AS (SELECT customer_id, CAST(date // 100 AS INTEGER) AS month, COUNT(DISTINCT order_number) AS orders, COUNT(*) AS baskets
      FROM baskets GROUP BY ALL),
s AS (SELECT customer_id, CAST(date // 100 AS INTEGER) AS month, SUM(total_cost) AS spend FROM pl GROUP BY ALL)
SELECT b.customer_id, b.month, b.orders, b.baskets, s.spend
FROM b LEFT JOIN s ON b.customer_id IS NOT DISTINCT FROM s.customer_id AND b.month = s.month
