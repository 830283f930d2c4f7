WITH per_customer AS (
    SELECT customer_id, CAST(DATE_TRUNC('month', MIN(order_date)) AS DATE) AS cohort_month, SUM(total) AS total_spent,
           FLOOR(EPOCH(MAX(order_date) - MIN(order_date)) / 86400) AS tenure
    FROM store_orders WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, COUNT(*) AS customers, AVG(CAST(total_spent AS DOUBLE)) AS avg_clv,
       AVG(CAST(total_spent AS DOUBLE) / tenure * 365) AS projected_annual_clv
FROM per_customer WHERE tenure > 0
GROUP BY cohort_month
