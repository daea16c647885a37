-- flag_high_price: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT cost, product_name, CASE WHEN (CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DOUBLE) END) > 30.0 THEN 1 ELSE 0 END AS high_price FROM products
