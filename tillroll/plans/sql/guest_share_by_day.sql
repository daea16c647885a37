-- guest_share_by_day: the expected result in DuckDB SQL, over views baskets, customers, products and purchases.
WITH marked AS (
  SELECT date, items, COALESCE(customer_id IN (SELECT customer_id FROM customers WHERE name = 'Store Guest Account'), FALSE) AS guest FROM baskets
),
b AS (SELECT date, COUNT(*) AS baskets, COUNT(*) FILTER (guest) AS guest_baskets FROM marked GROUP BY date),
costs AS (
  SELECT l.date, l.guest, CAST(l.it.amount AS DOUBLE) * (CASE WHEN regexp_full_match(p.cost, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(p.cost) AS DOUBLE) END) AS cost
  FROM (SELECT date, guest, UNNEST(items) AS it FROM marked) l JOIN products p ON l.it.product_id = p.product_id
),
r AS (SELECT date, SUM(cost) AS revenue, SUM(cost) FILTER (guest) AS guest_revenue FROM costs GROUP BY date)
SELECT b.date, baskets, guest_baskets, guest_baskets / baskets AS basket_share, COALESCE(revenue, 0) AS revenue,
  COALESCE(guest_revenue, 0) AS guest_revenue, COALESCE(guest_revenue, 0) / NULLIF(revenue, 0) AS revenue_share
FROM b LEFT JOIN r ON b.date = r.date
