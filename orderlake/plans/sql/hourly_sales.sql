SELECT CAST(hour(order_date) AS INTEGER) AS hour_of_day,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS total_sales,
       COUNT(*) AS order_count
FROM store_orders
GROUP BY 1
ORDER BY hour_of_day
