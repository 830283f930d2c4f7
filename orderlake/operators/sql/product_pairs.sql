WITH lines AS (
    SELECT b.order_id, b.product_id FROM basket_lines b
    WHERE b.product_id IN (SELECT product_id FROM products)
), pairs AS (
    SELECT a.product_id AS p1, c.product_id AS p2
    FROM lines a JOIN lines c ON a.order_id = c.order_id AND a.product_id < c.product_id
)
SELECT n1.product_name AS product1_name, n2.product_name AS product2_name, COUNT(*) AS times_ordered_together
FROM pairs JOIN products n1 ON pairs.p1 = n1.product_id JOIN products n2 ON pairs.p2 = n2.product_id
GROUP BY 1, 2
ORDER BY times_ordered_together DESC, product1_name, product2_name
LIMIT 10
