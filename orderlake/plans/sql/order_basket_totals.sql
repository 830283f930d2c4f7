WITH lines AS (SELECT DISTINCT * FROM basket_lines)
SELECT order_id,
       COUNT(DISTINCT line_no) AS lines,
       COUNT(DISTINCT product_id) AS distinct_products,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(20, 2)) AS basket_value
FROM lines
GROUP BY order_id
