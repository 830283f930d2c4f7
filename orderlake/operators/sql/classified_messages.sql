WITH parsed AS (
    SELECT seq, topic_partition, msg_offset, broker_ts, payload,
           COALESCE(TRY(json_valid(payload)), false)
               AND TRY(json_type(payload)) = 'OBJECT' AS is_object
    FROM order_messages
), texts AS (
    SELECT *,
           CASE WHEN is_object THEN json_keys(payload) END AS keys,
           CASE WHEN is_object THEN payload ->> '$.order_id' END AS t_order_id,
           CASE WHEN is_object THEN payload ->> '$.customer_id' END AS t_customer_id,
           CASE WHEN is_object THEN payload ->> '$.product_id' END AS t_product_id,
           CASE WHEN is_object THEN payload ->> '$.product_name' END AS t_product_name,
           CASE WHEN is_object THEN payload ->> '$.quantity' END AS t_quantity,
           CASE WHEN is_object THEN
               CASE WHEN TRY_CAST(NULLIF(regexp_extract(payload, '"price"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') AS DOUBLE)
                         = TRY_CAST(payload ->> '$.price' AS DOUBLE)
                    THEN regexp_extract(payload, '"price"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1)
                    ELSE payload ->> '$.price' END END AS t_price,
           CASE WHEN is_object THEN
               CASE WHEN TRY_CAST(NULLIF(regexp_extract(payload, '"total"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') AS DOUBLE)
                         = TRY_CAST(payload ->> '$.total' AS DOUBLE)
                    THEN regexp_extract(payload, '"total"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1)
                    ELSE payload ->> '$.total' END END AS t_total,
           CASE WHEN is_object THEN payload ->> '$.order_date' END AS t_order_date,
           CASE WHEN is_object THEN payload ->> '$.payment_method' END AS t_payment_method,
           CASE WHEN is_object THEN payload ->> '$.shipping_address' END AS t_shipping_address
    FROM parsed
), typed AS (
    SELECT *,
           CASE WHEN regexp_matches(t_order_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(t_order_id) AS BIGINT) END AS order_id,
           CASE WHEN regexp_matches(t_customer_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(t_customer_id) AS BIGINT) END AS customer_id,
           CASE WHEN regexp_matches(t_product_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(t_product_id) AS BIGINT) END AS product_id,
           t_product_name AS product_name,
           CASE WHEN regexp_matches(t_quantity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(t_quantity) AS INTEGER) END AS quantity,
           CASE WHEN regexp_matches(t_price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(TRY_CAST(trim(t_price) AS DECIMAL(38, 20)) AS DECIMAL(10, 2)) END AS price,
           CASE WHEN regexp_matches(t_total, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(TRY_CAST(trim(t_total) AS DECIMAL(38, 20)) AS DECIMAL(10, 2)) END AS total,
           CASE WHEN regexp_matches(t_order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                THEN TRY_CAST(
                    regexp_extract(t_order_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)
                    || COALESCE(' ' || NULLIF(regexp_extract(t_order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)', 1), ''), '')
                    AS TIMESTAMP) END AS order_date,
           t_payment_method AS payment_method,
           t_shipping_address AS shipping_address
    FROM texts
)
SELECT seq, topic_partition, msg_offset, broker_ts, payload,
       order_id, customer_id, product_id, product_name, quantity, price, total, order_date,
       payment_method, shipping_address,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN NOT list_has_all(keys, ['order_id', 'customer_id', 'product_id', 'product_name', 'quantity', 'price',
                                         'total', 'order_date', 'payment_method', 'shipping_address']) THEN 'missing_field'
            WHEN t_order_id IS NULL OR t_order_date IS NULL THEN 'null_required'
            WHEN (t_order_id IS NOT NULL AND order_id IS NULL) OR (t_customer_id IS NOT NULL AND customer_id IS NULL)
              OR (t_product_id IS NOT NULL AND product_id IS NULL) OR (t_quantity IS NOT NULL AND quantity IS NULL)
              OR (t_price IS NOT NULL AND price IS NULL) OR (t_total IS NOT NULL AND total IS NULL)
              OR (t_order_date IS NOT NULL AND order_date IS NULL) THEN 'bad_value'
            WHEN COALESCE(length(t_product_name) > 100, false) OR COALESCE(length(t_payment_method) > 50, false)
              OR COALESCE(length(t_shipping_address) > 200, false) THEN 'too_long'
       END AS reject_reason
FROM typed
