SELECT b.order_id, b.line_no, b.product_id, p.product_name, b.quantity, p.price, CAST(p.price * b.quantity AS DECIMAL(21, 2)) AS total
FROM basket_lines b JOIN products p ON b.product_id = p.product_id
