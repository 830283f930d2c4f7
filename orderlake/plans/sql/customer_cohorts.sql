WITH firsts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month
    FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), monthly AS (
    SELECT f.cohort_month, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
           COUNT(DISTINCT o.customer_id) AS customers, CAST(SUM(o.total) AS DECIMAL(20, 2)) AS revenue
    FROM store_orders o JOIN firsts f ON o.customer_id = f.customer_id
    GROUP BY 1, 2
)
SELECT cohort_month, order_month,
       CAST(((year(order_month) * 12 + month(order_month)) - (year(cohort_month) * 12 + month(cohort_month))) % 12 AS INTEGER) AS month_number,
       customers, revenue
FROM monthly
ORDER BY cohort_month, order_month
