SELECT order_id, customer_id, product_id, product_name, quantity, price, total, order_date,
       payment_method, shipping_address
FROM store_orders
UNION ALL
SELECT order_id, customer_id, product_id, product_name, quantity, price, total, order_date,
       payment_method, shipping_address
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, msg_offset) AS rn
      FROM classified_messages WHERE reject_reason IS NULL) ranked
WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM store_orders)
