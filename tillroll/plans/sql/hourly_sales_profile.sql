-- hourly_sales_profile: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH bl AS (
  SELECT b.date, b.customer_id, b.datetime, b.order_number, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT date, customer_id, datetime, order_number, UNNEST(items) AS it FROM baskets) b
),
pl AS (
  SELECT bl.*, (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(bl.amount AS DOUBLE) AS total_cost
  FROM bl LEFT JOIN customers c ON bl.customer_id = c.customer_id LEFT JOIN products p ON bl.product_id = p.product_id
),
b AS (SELECT CAST(substr(datetime, 9, 2) AS INTEGER) AS hour, COUNT(*) AS baskets FROM baskets WHERE (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL) GROUP BY 1),
u AS (SELECT CAST(substr(datetime, 9, 2) AS INTEGER) AS hour, SUM(CAST(amount AS DOUBLE)) AS units FROM bl WHERE (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL) GROUP BY 1),
r AS (SELECT CAST(substr(datetime, 9, 2) AS INTEGER) AS hour, SUM(total_cost) AS revenue FROM pl WHERE (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL) GROUP BY 1)
SELECT b.hour, b.baskets, u.units, r.revenue FROM b LEFT JOIN u ON b.hour = u.hour LEFT JOIN r ON b.hour = r.hour
