-- product_id_conflicts: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT product_id, COUNT(*) AS rows, COUNT(DISTINCT cost) AS distinct_costs,
       MIN(CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DOUBLE) END) AS min_cost, MAX(CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DOUBLE) END) AS max_cost
FROM products GROUP BY product_id
HAVING COUNT(DISTINCT (product_name, cost)) > 1
