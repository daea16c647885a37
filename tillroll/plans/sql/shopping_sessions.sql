-- shopping_sessions: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH b AS (
  SELECT customer_id, datetime, epoch(strptime(datetime, '%Y%m%d%H%M%S')) AS moment,
         COALESCE(list_sum(list_transform(items, lambda x: CAST(x.amount AS DOUBLE))), 0) AS units
  FROM (SELECT DISTINCT * FROM baskets) WHERE customer_id IS NOT NULL AND (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL)
),
s AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= 7200 THEN 0 ELSE 1 END AS begins FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY moment)
),
n AS (SELECT *, SUM(begins) OVER (PARTITION BY customer_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS number FROM s)
SELECT customer_id, MIN(datetime) AS session_start, MAX(datetime) AS session_end, COUNT(*) AS baskets, SUM(units) AS units
FROM n GROUP BY customer_id, number
