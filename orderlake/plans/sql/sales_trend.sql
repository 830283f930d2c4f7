SELECT sales_date, total_sales, order_count
FROM rollup_state
WHERE sales_date >= (SELECT MAX(sales_date) FROM rollup_state) - 7
ORDER BY sales_date
