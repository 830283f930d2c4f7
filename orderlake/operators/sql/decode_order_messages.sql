SELECT seq, order_id, customer_id, product_id, product_name, quantity, price, total, order_date,
       payment_method, shipping_address
FROM classified_messages
