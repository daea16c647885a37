-- products_cost_validation: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT product_name, product_id, cost, CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DOUBLE) END AS cost_value,
       COALESCE((CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DOUBLE) END) > 0, false) AS valid FROM products
