-- baskets_json_roundtrip: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
SELECT date, customer_id, datetime, order_number, items FROM baskets
