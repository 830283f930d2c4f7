WITH per_customer AS (
    SELECT customer_id, CAST(SUM(total) AS DECIMAL(20, 2)) AS total_spent,
           (epoch_us(MAX(order_date)) - epoch_us(MIN(order_date))) // 86400000000 AS tenure
    FROM store_orders GROUP BY customer_id
)
SELECT SUM(total_spent)::DOUBLE / NULLIF(COUNT(total_spent), 0) AS avg_clv,
       AVG(total_spent::DOUBLE / tenure) * 365.0 AS projected_annual_clv
FROM per_customer
WHERE tenure > 0
