SELECT c.customer_id, c.customer_name, c.email, c.join_date,
       COUNT(o.order_id) AS order_count,
       CAST(SUM(o.total) AS DECIMAL(20, 2)) AS total_spent,
       MIN(o.order_date) AS first_order_date,
       MAX(o.order_date) AS last_order_date
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.email, c.join_date
