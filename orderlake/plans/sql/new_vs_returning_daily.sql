WITH ranked AS (
    SELECT CAST(order_date AS DATE) AS order_date, customer_id,
           CASE WHEN customer_id IS NULL THEN NULL
                ELSE row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) END AS rn
    FROM store_orders
)
SELECT order_date,
       CAST(SUM(CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS first_orders,
       CAST(SUM(CASE WHEN rn > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_orders,
       CAST(SUM(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_orders
FROM ranked
GROUP BY order_date
