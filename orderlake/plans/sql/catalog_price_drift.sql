SELECT o.product_id, p.price AS list_price,
       COUNT(*) AS orders,
       CAST(SUM(CASE WHEN o.price <> p.price THEN 1 ELSE 0 END) AS BIGINT) AS off_list_orders,
       MIN(o.price) AS min_price, MAX(o.price) AS max_price
FROM store_orders o JOIN products p ON o.product_id = p.product_id
WHERE o.price IS NOT NULL
GROUP BY o.product_id, p.price
