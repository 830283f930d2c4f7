WITH per_method AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method,
           COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(20, 2)) AS revenue
    FROM store_orders
    GROUP BY 1, 2
)
SELECT month, payment_method, orders, revenue,
       orders::DOUBLE / SUM(orders) OVER (PARTITION BY month) AS order_share,
       revenue::DOUBLE / NULLIF(SUM(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS revenue_share
FROM per_method
