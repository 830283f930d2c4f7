SELECT feed_seq, product_id,
       CASE WHEN product_id IS NULL THEN 'null_id'
            WHEN product_name IS NULL THEN 'null_name'
            WHEN price IS NULL THEN 'null_price'
            WHEN length(product_name) > 100 THEN 'too_long' END AS reason
FROM catalog_feed
WHERE product_id IS NULL OR product_name IS NULL OR price IS NULL OR length(product_name) > 100
