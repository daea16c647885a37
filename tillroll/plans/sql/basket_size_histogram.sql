-- basket_size_histogram: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT CAST(len(items) AS INTEGER) AS size, COUNT(*) AS baskets FROM baskets GROUP BY 1
