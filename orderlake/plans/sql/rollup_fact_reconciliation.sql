WITH accepted AS (
    SELECT CAST(order_date AS DATE) AS order_date, COUNT(*) AS accepted_messages
    FROM classified_messages WHERE reject_reason IS NULL GROUP BY 1
), inserted AS (
    SELECT CAST(order_date AS DATE) AS order_date, COUNT(*) AS inserted_orders
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, msg_offset) AS rn
          FROM classified_messages WHERE reject_reason IS NULL) ranked
    WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM store_orders)
    GROUP BY 1
)
SELECT a.order_date, a.accepted_messages, COALESCE(i.inserted_orders, 0) AS inserted_orders,
       a.accepted_messages - COALESCE(i.inserted_orders, 0) AS extra_messages
FROM accepted a LEFT JOIN inserted i ON a.order_date = i.order_date
