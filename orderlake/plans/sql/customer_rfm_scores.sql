WITH customers AS (
  SELECT customer_id, CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2024-05-31') AS INTEGER) AS recency_days,
         count(*) AS order_count, CAST(coalesce(sum(total), 0) AS DECIMAL(20, 2)) AS total_spent
  FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, order_count, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
