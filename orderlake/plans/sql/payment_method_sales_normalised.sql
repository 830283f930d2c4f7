SELECT lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method,
       COUNT(*) AS order_count,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS total_sales,
       SUM(total)::DOUBLE / NULLIF(COUNT(total), 0) AS avg_order_value,
       COALESCE(list_sort(list(DISTINCT payment_method) FILTER (WHERE payment_method IS NOT NULL)), []) AS spellings
FROM store_orders
GROUP BY 1
ORDER BY total_sales DESC NULLS FIRST, payment_method NULLS FIRST
