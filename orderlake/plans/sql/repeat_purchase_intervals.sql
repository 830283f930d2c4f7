WITH ordered AS (
    SELECT customer_id, order_date,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous
    FROM store_orders
    WHERE customer_id IS NOT NULL
)
SELECT CAST((epoch_us(order_date) - epoch_us(previous)) // 86400000000 AS BIGINT) AS gap_days,
       COUNT(*) AS intervals
FROM ordered
WHERE previous IS NOT NULL
GROUP BY 1
