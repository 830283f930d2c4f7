SELECT product_id, product_name,
       COUNT(*) AS units_sold,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS total_revenue,
       SUM(total)::DOUBLE / NULLIF(SUM(quantity), 0) AS avg_unit_price,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM store_orders
GROUP BY product_id, product_name
ORDER BY total_revenue DESC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST
