SELECT p.category, COUNT(*) AS orders, CAST(SUM(o.quantity) AS BIGINT) AS units, CAST(SUM(o.total) AS DECIMAL(20, 2)) AS revenue
FROM store_orders o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY p.category
