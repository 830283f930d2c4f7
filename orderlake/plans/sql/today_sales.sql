SELECT CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(20, 2)) AS today_sales,
       CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS today_orders
FROM rollup_state
WHERE sales_date = (SELECT MAX(sales_date) FROM rollup_state)
