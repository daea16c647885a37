-- customer_feature_history_job: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH b AS (
  SELECT *, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         COALESCE(list_sum(list_transform(items, lambda x: CAST(x.amount AS DOUBLE))), 0) AS units
  FROM (SELECT DISTINCT * FROM baskets) WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
),
s AS (
  SELECT CAST(d AS DATE) AS snapshot
  FROM (SELECT UNNEST(generate_series(MIN(day) + INTERVAL 1 DAY, CAST(MAX(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM b) WHERE isodow(d) = 1
),
k AS (
  SELECT s.snapshot, b.*, rank() OVER (PARTITION BY s.snapshot, b.order_number ORDER BY b.date DESC, b.datetime DESC NULLS LAST) AS place
  FROM s JOIN b ON b.day < s.snapshot
)
SELECT snapshot, customer_id, COUNT(*) AS orders, COUNT(*) FILTER (snapshot - day <= 28) AS orders_28d,
       COALESCE(SUM(units) FILTER (snapshot - day <= 28), 0) AS units_28d, CAST(MIN(snapshot - day) AS INTEGER) AS days_since_last
FROM k WHERE customer_id IS NOT NULL AND (place = 1 OR order_number IS NULL)
GROUP BY snapshot, customer_id
