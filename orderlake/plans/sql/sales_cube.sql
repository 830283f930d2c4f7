SELECT month, category, payment_method, GROUPING(month) = 1 AS all_months, GROUPING(category) = 1 AS all_categories,
       GROUPING(payment_method) = 1 AS all_payment_methods, COUNT(*) AS orders, SUM(quantity) AS units,
       CAST(SUM(total) AS DECIMAL(20, 2)) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT CAST(DATE_TRUNC('month', order_date) AS DATE) AS month, category, payment_method, quantity, total, customer_id
      FROM store_orders LEFT JOIN products USING (product_id))
GROUP BY CUBE (month, category, payment_method)
HAVING COUNT(*) > 0
