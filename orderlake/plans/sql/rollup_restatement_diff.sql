WITH restated AS (
    SELECT CAST(order_date AS DATE) AS sales_date,
           CAST(CASE WHEN COUNT(total) = COUNT(*) THEN SUM(total) END AS DECIMAL(20, 2)) AS restated_total,
           COUNT(*) AS restated_count
    FROM store_orders
    GROUP BY 1
)
SELECT COALESCE(r.sales_date, s.sales_date) AS sales_date,
       r.total_sales AS stored_total, r.order_count AS stored_count,
       s.restated_total, s.restated_count,
       COALESCE(r.order_count, 0) - COALESCE(s.restated_count, 0) AS count_gap,
       r.total_sales IS NOT DISTINCT FROM s.restated_total AS totals_agree
FROM rollup_state r FULL OUTER JOIN restated s ON r.sales_date = s.sales_date
