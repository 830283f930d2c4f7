WITH monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(total) AS DECIMAL(20, 2)) AS monthly_sales
    FROM store_orders GROUP BY 1
), paired AS (
    SELECT c.month, c.monthly_sales, p.monthly_sales AS previous_month_sales,
           CAST(10000 * (c.monthly_sales - p.monthly_sales) * 100 AS HUGEINT) AS n,
           CAST(p.monthly_sales * 100 AS HUGEINT) AS d
    FROM monthly c LEFT JOIN monthly p ON c.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
)
SELECT month, monthly_sales, previous_month_sales,
       -- 100 * (cur - prev) / prev rounded half away from zero to 2 places, in exact integers
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END
           AS growth_rate_percentage
FROM paired
ORDER BY month DESC
