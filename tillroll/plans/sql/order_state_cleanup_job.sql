-- order_state_cleanup_job: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH kept AS (SELECT DISTINCT date // 100 AS month FROM baskets ORDER BY month DESC LIMIT 2)
SELECT k.month, COUNT(DISTINCT b.order_number) AS orders,
  COUNT(DISTINCT ROW(b.date, b.customer_id, b.datetime, b.order_number, b.items)) AS contents
FROM kept k JOIN baskets b ON b.date // 100 <= k.month
WHERE b.order_number IS NOT NULL GROUP BY k.month
