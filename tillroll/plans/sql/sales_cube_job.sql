-- sales_cube_job: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH lines AS (SELECT date // 100 AS month, customer_id, UNNEST(items) AS it FROM baskets),
priced AS (
  SELECT l.month, l.customer_id, COALESCE(lower(trim(c.city)), '(unknown)') AS city,
    list_filter(regexp_split_to_array(lower(p.product_name), '[ -]'), lambda x: x <> '') AS words,
    CAST(l.it.amount AS DOUBLE) * (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) AS cost
  FROM lines l LEFT JOIN customers c ON l.customer_id = c.customer_id LEFT JOIN products p ON l.it.product_id = p.product_id
),
typed AS (SELECT *, CASE WHEN len(words) >= 2 THEN words[-2] ELSE '(unknown)' END AS product_type FROM priced)
SELECT month, city, product_type, COUNT(*) AS lines, SUM(cost) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM typed GROUP BY CUBE (month, city, product_type) HAVING COUNT(*) > 0
