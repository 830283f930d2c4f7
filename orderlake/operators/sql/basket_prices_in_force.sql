WITH lines AS (SELECT DISTINCT ON (order_id, line_no) order_id, line_no, product_id, unit_price FROM basket_lines),
bought AS (SELECT l.*, o.order_date AS bought_at FROM lines l LEFT JOIN store_orders o USING (order_id)),
latest AS (
  SELECT b.order_id, b.line_no, c.price FROM bought b
  JOIN store_orders c ON c.product_id = b.product_id AND c.order_date < b.bought_at AND c.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.order_id, b.line_no ORDER BY c.order_date DESC, c.order_id DESC) <= 5),
medians AS (SELECT order_id, line_no, list_sort(list(price))[(count(*) + 1) // 2] AS price_in_force FROM latest GROUP BY ALL)
SELECT order_id, line_no, product_id, bought_at, unit_price, price_in_force, unit_price - price_in_force AS difference
FROM bought LEFT JOIN medians USING (order_id, line_no)
