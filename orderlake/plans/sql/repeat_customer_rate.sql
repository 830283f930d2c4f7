WITH per_customer AS (
    SELECT customer_id, COUNT(*) AS order_count FROM store_orders GROUP BY customer_id
), counts AS (
    SELECT COUNT(*) AS total_customers,
           CAST(SUM(CASE WHEN order_count > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers
    FROM per_customer
)
SELECT total_customers, repeat_customers,
       -- 100 * repeat / total rounded half away from zero to 2 places, in exact integers
       CAST((20000 * CAST(repeat_customers AS HUGEINT) + total_customers) // (2 * total_customers) AS DOUBLE) / 100
           AS repeat_rate_percentage
FROM counts
