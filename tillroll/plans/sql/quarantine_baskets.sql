-- quarantine_baskets: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT date, customer_id, datetime, order_number, items,
  CASE
    WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer'
    WHEN order_number IS NULL OR NOT regexp_full_match(order_number, '^[0-9]{13}$') THEN 'no_order_number'
    WHEN datetime IS NULL OR NOT (regexp_full_match(datetime, '^[0-9]{14}$') AND substr(datetime, 1, 4) <> '0000' AND try_strptime(datetime, '%Y%m%d%H%M%S') IS NOT NULL) THEN 'bad_datetime'
    WHEN items IS NULL OR len(items) = 0 THEN 'no_items'
    WHEN len(list_filter(items, lambda x: x IS NULL OR x.product_id IS NULL OR x.amount IS NULL OR x.amount <= 0)) > 0 THEN 'bad_item'
  END AS reason
FROM baskets
