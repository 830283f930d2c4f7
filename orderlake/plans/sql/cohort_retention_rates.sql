WITH firsts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month
    FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), cells AS (
    SELECT f.cohort_month,
           CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER)
               AS month_number,
           COUNT(DISTINCT o.customer_id) AS customers
    FROM store_orders o JOIN firsts f ON o.customer_id = f.customer_id
    GROUP BY 1, 2
)
SELECT cohort_month, month_number, customers,
       MAX(CASE WHEN month_number = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       customers::DOUBLE / MAX(CASE WHEN month_number = 0 THEN customers END) OVER (PARTITION BY cohort_month)
           AS retention
FROM cells
