-- frequent_product_pairs: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH sets AS (
  SELECT row_number() OVER () AS basket, list_sort(list_distinct(list_filter(list_transform(COALESCE(items, []), lambda x: x.product_id), lambda p: p IS NOT NULL))) AS s
  FROM baskets
),
m AS (SELECT GREATEST(2, CAST(ceil((SELECT COUNT(*) FROM baskets) * 0.0005) AS BIGINT)) AS m),
e AS (SELECT basket, UNNEST(s) AS product_id FROM sets)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
FROM e a JOIN e b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= (SELECT m FROM m)
