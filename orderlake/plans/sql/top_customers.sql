SELECT customer_id,
       COUNT(*) AS order_count,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS total_spent,
       SUM(total)::DOUBLE / NULLIF(COUNT(total), 0) AS avg_order_value,
       MAX(order_date) AS last_order_date
FROM store_orders
GROUP BY customer_id
ORDER BY total_spent DESC NULLS FIRST, customer_id ASC NULLS FIRST
LIMIT 50
