-- purchases_to_baskets: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT customer_id, purchase_datetime,
       list({'amount': amount, 'product_id': product_id} ORDER BY product_id NULLS FIRST, amount NULLS FIRST) AS items,
       COUNT(*) AS lines
FROM purchases GROUP BY customer_id, purchase_datetime
