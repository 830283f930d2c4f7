WITH ordered AS (
    SELECT customer_id, order_date,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous
    FROM store_orders
    WHERE customer_id IS NOT NULL
), gaps AS (
    SELECT customer_id, (epoch_us(order_date) - epoch_us(previous)) // 86400000000 AS gap_days
    FROM ordered WHERE previous IS NOT NULL
)
SELECT customer_id, COUNT(*) AS intervals,
       quantile_cont(gap_days, 0.5) AS median_gap_days,
       CAST(MAX(gap_days) AS BIGINT) AS longest_gap_days
FROM gaps
GROUP BY customer_id
