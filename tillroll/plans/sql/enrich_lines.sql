-- enrich_lines: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH lines AS (
  SELECT customer_id, order_number, date, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT customer_id, order_number, date, UNNEST(items) AS it FROM baskets)
),
enriched AS (
  SELECT l.customer_id, c.name, l.order_number, l.date, l.amount, l.product_id, p.cost, p.product_name
  FROM lines l
  LEFT JOIN customers c ON l.customer_id = c.customer_id
  LEFT JOIN products p ON l.product_id = p.product_id
)
SELECT * FROM enriched
