-- distinct_mean_baseline: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH price AS (
  SELECT product_id, COUNT(*) AS k,
         SUM(CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
                  THEN CAST(replace(CAST(TRY_CAST(trim(cost) AS DECIMAL(27,18)) AS VARCHAR), '.', '') AS HUGEINT) END) AS cost_units
  FROM products GROUP BY product_id
),
lines AS (
  SELECT customer_id, order_number, date, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT customer_id, order_number, date, UNNEST(items) AS it FROM baskets WHERE date >= 20220601)
),
sums AS (
  SELECT l.customer_id, l.order_number,
         SUM(CAST(l.amount AS HUGEINT) * p.cost_units) AS n,
         SUM(CAST(l.amount AS HUGEINT) * COALESCE(p.k, 1)) AS a
  FROM lines l LEFT JOIN price p ON l.product_id = p.product_id
  GROUP BY l.customer_id, l.order_number
),
fr AS (
  SELECT customer_id, order_number,
         CASE WHEN n IS NOT NULL AND a IS NOT NULL AND a <> 0 THEN n * sign(a) // gcd(n, a * CAST(1000000000000000000 AS HUGEINT)) END AS num,
         CASE WHEN n IS NOT NULL AND a IS NOT NULL AND a <> 0 THEN abs(a) * CAST(1000000000000000000 AS HUGEINT) // gcd(n, a * CAST(1000000000000000000 AS HUGEINT)) END AS den
  FROM sums
),
baseline AS (
  SELECT AVG(CAST(num AS DOUBLE) / CAST(den AS DOUBLE)) AS b
  FROM (SELECT DISTINCT num, den FROM fr WHERE num IS NOT NULL)
),
scored AS (
  SELECT DISTINCT fr.customer_id,
         CASE WHEN fr.customer_id IS NOT NULL AND fr.order_number IS NOT NULL THEN fr.num END AS num,
         CASE WHEN fr.customer_id IS NOT NULL AND fr.order_number IS NOT NULL THEN fr.den END AS den
  FROM fr
),
score AS (
  SELECT s.customer_id,
         (CAST(s.num AS DOUBLE) / CAST(s.den AS DOUBLE)) / baseline.b AS client_specialness_score,
         CASE WHEN CAST(s.num AS DOUBLE) / CAST(s.den AS DOUBLE) > baseline.b THEN 1 ELSE 0 END AS special_client
  FROM scored s, baseline
)
SELECT b AS baseline FROM baseline
