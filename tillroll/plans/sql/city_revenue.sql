-- city_revenue: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH lines AS (
  SELECT customer_id, order_number, date, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT customer_id, order_number, date, UNNEST(items) AS it FROM baskets WHERE date >= 20220601)
),
cl AS (
  SELECT lower(trim(c.city)) AS city, l.customer_id, (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) * CAST(l.amount AS DOUBLE) AS total_cost
  FROM lines l LEFT JOIN customers c ON l.customer_id = c.customer_id LEFT JOIN products p ON l.product_id = p.product_id
)
SELECT city, SUM(total_cost) AS revenue, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines FROM cl GROUP BY city
