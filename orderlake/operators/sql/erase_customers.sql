SELECT order_id, CASE WHEN erased THEN NULL ELSE customer_id END AS customer_id, product_id, product_name, quantity,
       price, total, order_date, payment_method, CASE WHEN erased THEN NULL ELSE shipping_address END AS shipping_address
FROM (SELECT *, coalesce(customer_id IN (1000000001, 1000000002, 1000000003), false) AS erased FROM store_orders)
