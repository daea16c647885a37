-- customers_csv_roundtrip: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT name, customer_id, city FROM customers
