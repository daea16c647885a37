-- products_csv_roundtrip: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT product_name, product_id, cost FROM products
