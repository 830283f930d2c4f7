SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(20, 2)) AS total_sales FROM store_orders
