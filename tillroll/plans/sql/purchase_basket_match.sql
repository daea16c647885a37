-- purchase_basket_match: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH b AS (
  SELECT DISTINCT customer_id, datetime, order_number, CAST(strptime(substr(datetime, 1, 8), '%Y%m%d') AS DATE) AS day
  FROM baskets WHERE customer_id IS NOT NULL AND (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL)
),
p AS (
  SELECT row_number() OVER () AS line, *,
         CASE WHEN regexp_full_match(purchase_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(purchase_datetime, '%Y-%m-%d') AS DATE) END AS purchase_day
  FROM purchases
)
SELECT p.customer_id, p.product_id, p.amount, p.purchase_datetime, b.order_number, b.datetime AS basket_datetime,
       CAST(date_diff('day', b.day, p.purchase_day) AS INTEGER) AS days_since
FROM p LEFT JOIN b ON b.customer_id = p.customer_id AND b.day <= p.purchase_day
QUALIFY row_number() OVER (PARTITION BY p.line ORDER BY b.datetime DESC NULLS LAST, b.order_number DESC NULLS LAST) = 1
