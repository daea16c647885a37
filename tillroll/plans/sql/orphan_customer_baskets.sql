-- orphan_customer_baskets: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT customer_id, COUNT(*) AS baskets, MIN(date) AS first_date, MAX(date) AS last_date
FROM baskets b WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
GROUP BY customer_id
