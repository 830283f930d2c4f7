SELECT product_name, list_sort(list(product_id)) AS product_ids, COUNT(*) AS id_count
FROM products
GROUP BY product_name
HAVING COUNT(*) > 1
