WITH accepted AS (
    SELECT * FROM classified_messages WHERE reject_reason IS NULL
), per_id AS (
    SELECT order_id, COUNT(*) AS messages,
           COUNT(DISTINCT (customer_id, product_id, product_name, quantity, price, total, order_date,
                           payment_method, shipping_address)) AS versions,
           arg_min(seq, (broker_ts, topic_partition, msg_offset)) AS first_seq
    FROM accepted GROUP BY order_id
)
SELECT p.order_id, p.messages, p.versions, s.order_id IS NOT NULL AS in_store_orders, p.first_seq
FROM per_id p LEFT JOIN store_orders s ON p.order_id = s.order_id
WHERE p.messages > 1 OR s.order_id IS NOT NULL
