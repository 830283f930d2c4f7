WITH lines AS (
    SELECT DISTINCT b.order_id, b.product_id FROM basket_lines b
    WHERE b.product_id IN (SELECT product_id FROM products)
)
SELECT a.product_id AS product1_id, c.product_id AS product2_id, COUNT(*) AS orders_together
FROM lines a JOIN lines c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2
