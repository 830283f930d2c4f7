SELECT o.order_id, 'customer' AS missing, o.customer_id AS ref_id
FROM store_orders o
WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT o.order_id, 'product' AS missing, o.product_id AS ref_id
FROM store_orders o
WHERE o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM products)
