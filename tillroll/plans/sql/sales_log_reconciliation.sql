-- sales_log_reconciliation: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH sold AS (
  SELECT day, it.product_id AS product_id, SUM(CAST(it.amount AS DOUBLE)) AS units
  FROM (
    SELECT CAST(try_strptime(datetime, '%Y%m%d%H%M%S') AS DATE) AS day, UNNEST(items) AS it FROM baskets
    WHERE regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL
  )
  WHERE it.product_id IS NOT NULL AND it.amount IS NOT NULL GROUP BY ALL
),
logged AS (
  SELECT CAST(try_strptime(purchase_datetime, '%Y-%m-%d') AS DATE) AS day, product_id, SUM(amount) AS units FROM purchases
  WHERE regexp_full_match(purchase_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(purchase_datetime, '%Y-%m-%d') IS NOT NULL
    AND product_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT day, product_id, COALESCE(s.units, 0) AS basket_units, COALESCE(l.units, 0) AS log_units, COALESCE(s.units, 0) - COALESCE(l.units, 0) AS difference
FROM sold s FULL JOIN logged l USING (day, product_id)
WHERE COALESCE(s.units, 0) <> COALESCE(l.units, 0)
