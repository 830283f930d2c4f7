WITH added AS (
    SELECT CAST(order_date AS DATE) AS sales_date, total FROM classified_messages WHERE reject_reason IS NULL
), combined AS (
    SELECT sales_date, total_sales AS amount, order_count AS n, total_sales IS NULL AS poisoned FROM rollup_state
    UNION ALL
    SELECT sales_date, total AS amount, 1 AS n, total IS NULL AS poisoned FROM added
)
SELECT sales_date, CAST(CASE WHEN bool_or(poisoned) THEN NULL ELSE SUM(amount) END AS DECIMAL(20, 2)) AS total_sales,
       CAST(SUM(n) AS BIGINT) AS order_count
FROM combined
GROUP BY sales_date
