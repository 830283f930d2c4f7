SELECT payment_method,
       COUNT(*) AS order_count,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS total_sales,
       SUM(total)::DOUBLE / NULLIF(COUNT(total), 0) AS avg_order_value
FROM store_orders
GROUP BY payment_method
ORDER BY total_sales DESC NULLS FIRST, payment_method NULLS FIRST
