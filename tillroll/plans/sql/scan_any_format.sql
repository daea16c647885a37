-- scan_any_format: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT 'parquet' AS format, product_name, product_id, cost FROM products
UNION ALL
SELECT 'orc' AS format, product_name, product_id, cost FROM products
UNION ALL
SELECT 'json' AS format, product_name, product_id, cost FROM products
UNION ALL
SELECT 'csv' AS format, product_name, product_id, cost FROM products
