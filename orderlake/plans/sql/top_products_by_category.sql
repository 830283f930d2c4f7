WITH per_name AS (
    SELECT p.category, o.product_name,
           CAST(SUM(o.quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(o.total) AS DECIMAL(20, 2)) AS total_revenue
    FROM store_orders o LEFT JOIN products p ON o.product_id = p.product_id
    GROUP BY p.category, o.product_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category
                                 ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS FIRST) AS rank
    FROM per_name
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_name, total_quantity, total_revenue
FROM ranked
WHERE rank <= 3
