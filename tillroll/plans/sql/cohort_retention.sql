-- cohort_retention: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date // 100 AS INTEGER) AS month
  FROM baskets WHERE customer_id IS NOT NULL AND order_number IS NOT NULL
),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT c.cohort_month, a.month, COUNT(*) AS customers
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
GROUP BY c.cohort_month, a.month
