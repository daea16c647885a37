-- flatten_baskets: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH lines AS (
  SELECT customer_id, order_number, date, it.amount AS amount, it.product_id AS product_id
  FROM (SELECT customer_id, order_number, date, UNNEST(items) AS it FROM baskets)
)
SELECT customer_id, order_number, date, amount, product_id FROM lines
