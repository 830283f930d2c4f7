SELECT CAST(order_date AS DATE) AS sales_date,
       CAST(CASE WHEN COUNT(total) = COUNT(*) THEN SUM(total) END AS DECIMAL(20, 2)) AS total_sales,
       COUNT(*) AS order_count
FROM store_orders
GROUP BY 1
