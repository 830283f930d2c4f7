SELECT customer_id,
       COUNT(*) AS order_count,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS total_spent,
       SUM(total)::DOUBLE / NULLIF(COUNT(total), 0) AS avg_order_value,
       MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date,
       CAST((epoch_us(MAX(order_date)) - epoch_us(MIN(order_date))) // 86400000000 AS BIGINT) AS tenure_days
FROM store_orders
GROUP BY customer_id
