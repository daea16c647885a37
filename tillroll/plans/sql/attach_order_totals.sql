-- attach_order_totals: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH lines AS (
  SELECT customer_id, order_number, date, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT customer_id, order_number, date, UNNEST(items) AS it FROM baskets WHERE date >= 20220601)
),
enriched AS (
  SELECT l.customer_id, c.name, l.order_number, l.date, l.amount, l.product_id, p.cost, p.product_name
  FROM lines l
  LEFT JOIN customers c ON l.customer_id = c.customer_id
  LEFT JOIN products p ON l.product_id = p.product_id
),
priced AS (
  SELECT *, (CASE WHEN regexp_full_match(cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DOUBLE) END) * CAST(amount AS DOUBLE) AS total_cost FROM enriched
),
ot AS (
  SELECT customer_id, order_number, SUM(total_cost) AS order_total_cost, SUM(CAST(amount AS DOUBLE)) AS order_total_items,
         CASE WHEN SUM(CAST(amount AS DOUBLE)) <> 0 THEN SUM(total_cost) / SUM(CAST(amount AS DOUBLE)) END AS order_average
  FROM priced GROUP BY customer_id, order_number
)
SELECT p.*, ot.order_total_cost, ot.order_total_items, ot.order_average
FROM priced p LEFT JOIN ot ON p.customer_id = ot.customer_id AND p.order_number = ot.order_number
