SELECT customer_id, customer_name, email, join_date FROM customers
UNION ALL
SELECT customer_id, NULL, NULL, CAST(min(order_date) AS DATE) FROM store_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
GROUP BY customer_id
