-- purchases_daily_spend: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH p AS (
  SELECT customer_id, product_id, amount,
         CASE WHEN regexp_full_match(purchase_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND substr(purchase_datetime, 1, 4) <> '0000'
              THEN CAST(try_strptime(purchase_datetime, '%Y-%m-%d') AS DATE) END AS day
  FROM purchases
),
spend AS (
  SELECT p.customer_id, p.day, SUM(CAST(p.amount AS DOUBLE) * (CASE WHEN regexp_full_match(c.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(c.cost) AS DOUBLE) END)) AS spend
  FROM p JOIN products c ON p.product_id = c.product_id GROUP BY ALL
)
SELECT g.customer_id, g.day, g.lines, g.units, s.spend
FROM (SELECT customer_id, day, COUNT(*) AS lines, SUM(amount) AS units FROM p GROUP BY ALL) g
LEFT JOIN spend s ON g.customer_id IS NOT DISTINCT FROM s.customer_id AND g.day IS NOT DISTINCT FROM s.day
