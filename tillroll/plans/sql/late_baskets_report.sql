-- late_baskets_report: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT CAST(date_diff('day', CAST(strptime(substr(datetime, 1, 8), '%Y%m%d') AS DATE), CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
       COUNT(*) AS baskets, COUNT(DISTINCT customer_id) AS customers
FROM baskets WHERE (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL) GROUP BY 1
