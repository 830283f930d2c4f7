SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(total) AS DECIMAL(20, 2)) AS total_revenue
FROM store_orders
GROUP BY product_name
ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 5
