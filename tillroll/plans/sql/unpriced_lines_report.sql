-- unpriced_lines_report: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH lines AS (
  SELECT customer_id, order_number, date, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT customer_id, order_number, date, UNNEST(items) AS it FROM baskets)
),
cat AS (SELECT product_id, MAX(CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN 1 ELSE 0 END) AS priced FROM products GROUP BY product_id),
r AS (
  SELECT l.product_id, l.amount,
         CASE WHEN l.product_id IS NULL THEN 'no_product_id' WHEN cat.priced IS NULL THEN 'unknown_product' WHEN cat.priced = 0 THEN 'no_cost' END AS reason
  FROM lines l LEFT JOIN cat ON l.product_id = cat.product_id
)
SELECT product_id, reason, COUNT(*) AS lines, SUM(CAST(amount AS DOUBLE)) AS units FROM r WHERE reason IS NOT NULL GROUP BY product_id, reason
