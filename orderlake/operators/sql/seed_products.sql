WITH loadable AS (
    SELECT * FROM catalog_feed
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL AND length(product_name) <= 100
), firsts AS (
    SELECT product_id, product_name, price, category,
           row_number() OVER (PARTITION BY product_id ORDER BY feed_seq) AS rn
    FROM loadable
)
SELECT product_id, product_name, price, category FROM products
UNION ALL
SELECT product_id, product_name, price, category FROM firsts
WHERE rn = 1 AND product_id NOT IN (SELECT product_id FROM products)
