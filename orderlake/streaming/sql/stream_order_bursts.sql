WITH kept AS (
  SELECT * FROM classified_messages WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, msg_offset) = 1),
steps AS (
  SELECT customer_id, order_date, total, order_id,
         coalesce(order_date - lag(order_date) OVER by_time >= INTERVAL 60 MINUTE, true) AS apart
  FROM kept WHERE customer_id IS NOT NULL
  WINDOW by_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
runs AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS run FROM steps)
SELECT customer_id, min(order_date) AS burst_start, max(order_date) AS burst_end, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(20, 2)) AS total_spent
FROM runs GROUP BY customer_id, run HAVING count(*) >= 3
