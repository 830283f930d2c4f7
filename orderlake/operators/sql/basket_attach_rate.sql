WITH lines AS (
    SELECT DISTINCT order_id, product_id FROM basket_lines
    WHERE product_id IN (SELECT product_id FROM products)
), baskets AS (
    SELECT product_id, COUNT(*) AS anchor_baskets FROM lines GROUP BY product_id
), together AS (
    SELECT a.product_id AS anchor_id, b.product_id AS other_id, COUNT(*) AS baskets_with_other
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
)
SELECT t.anchor_id, t.other_id, b.anchor_baskets, t.baskets_with_other,
       t.baskets_with_other::DOUBLE / b.anchor_baskets AS attach_rate
FROM together t JOIN baskets b ON t.anchor_id = b.product_id
