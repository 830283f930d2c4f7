WITH known AS (SELECT * FROM store_orders WHERE customer_id IS NOT NULL),
last AS (
  SELECT customer_id, product_id AS last_id FROM known WHERE product_id IN (SELECT product_id FROM products)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1),
lines AS (SELECT DISTINCT order_id, product_id FROM basket_lines WHERE product_id IN (SELECT product_id FROM products)),
together AS (
  SELECT a.product_id AS last_id, b.product_id, count(*) AS orders_together
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
owned AS (
  SELECT customer_id, product_id FROM known
  UNION SELECT customer_id, b.product_id FROM known JOIN basket_lines b USING (order_id))
SELECT l.customer_id, row_number() OVER (PARTITION BY l.customer_id ORDER BY orders_together DESC, t.product_id) AS rank,
       t.product_id, p.product_name, l.last_id AS because_product_id, orders_together
FROM last l JOIN together t USING (last_id) JOIN products p ON p.product_id = t.product_id
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer_id = l.customer_id AND o.product_id = t.product_id)
QUALIFY rank <= 5
