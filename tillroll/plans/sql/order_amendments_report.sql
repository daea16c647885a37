-- order_amendments_report: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH contents AS (
  SELECT date, customer_id, datetime, order_number, items, COUNT(*) AS filings
  FROM baskets WHERE order_number IS NOT NULL GROUP BY ALL
)
SELECT order_number, COUNT(*) AS versions, SUM(filings) AS filings, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT customer_id) AS customers
FROM contents GROUP BY order_number HAVING COUNT(*) > 1
