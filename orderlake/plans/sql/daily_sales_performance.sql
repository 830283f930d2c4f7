SELECT CAST(order_date AS DATE) AS day,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS daily_sales,
       COUNT(*) AS order_count,
       SUM(total)::DOUBLE / NULLIF(COUNT(total), 0) AS avg_order_value
FROM store_orders
GROUP BY 1
ORDER BY day DESC NULLS FIRST
