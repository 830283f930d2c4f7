SELECT order_id, price, quantity, total,
       CAST(price * quantity AS DECIMAL(21, 2)) AS expected_total,
       CAST(total - price * quantity AS DECIMAL(22, 2)) AS difference
FROM store_orders
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total IS NOT NULL AND total <> price * quantity
