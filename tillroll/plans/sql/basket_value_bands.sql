-- basket_value_bands: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH c AS (
  SELECT date, customer_id, datetime, order_number, items, COUNT(*) AS records FROM baskets GROUP BY ALL
),
e AS (SELECT row_number() OVER () AS id, * FROM c),
l AS (
  SELECT id, customer_id, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT id, customer_id, UNNEST(items) AS it FROM e)
),
v AS (
  SELECT l.id, SUM((CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(l.amount AS DOUBLE)) AS value
  FROM l LEFT JOIN customers cu ON l.customer_id = cu.customer_id LEFT JOIN products p ON l.product_id = p.product_id
  GROUP BY l.id
),
b AS (SELECT e.records, v.value FROM e LEFT JOIN v ON e.id = v.id)
SELECT CAST(CASE WHEN value >= 500 THEN 500 WHEN value >= 250 THEN 250 WHEN value >= 100 THEN 100 WHEN value >= 50 THEN 50 WHEN value >= 25 THEN 25 WHEN value >= 10 THEN 10 WHEN value >= 0 THEN 0 END AS INTEGER) AS band_from, SUM(records) AS baskets, SUM(value * records) AS revenue
FROM b GROUP BY 1
