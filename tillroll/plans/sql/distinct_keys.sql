-- distinct_keys: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT DISTINCT customer_id FROM baskets
