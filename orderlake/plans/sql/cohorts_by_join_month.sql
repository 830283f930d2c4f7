WITH joined AS (
    SELECT CAST(date_trunc('month', c.join_date) AS DATE) AS join_month,
           CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
           o.customer_id, o.total
    FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE c.join_date IS NOT NULL
)
SELECT join_month, order_month,
       CAST((year(order_month) * 12 + month(order_month)) - (year(join_month) * 12 + month(join_month)) AS INTEGER)
           AS months_since_join,
       COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS revenue
FROM joined
GROUP BY join_month, order_month
