-- repeat_purchase_intervals: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH orders AS (
  SELECT customer_id, order_number, CAST(strptime(CAST(MIN(date) AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM baskets WHERE customer_id IS NOT NULL AND order_number IS NOT NULL
  GROUP BY customer_id, order_number
),
gaps AS (
  SELECT customer_id,
         CAST(date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day, order_number), day) AS INTEGER) AS gap_days
  FROM orders
)
SELECT gap_days, COUNT(*) AS occurrences, COUNT(DISTINCT customer_id) AS customers
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days
