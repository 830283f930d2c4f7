WITH facts AS (
    SELECT product_name, quantity, total FROM store_orders
    UNION ALL
    SELECT product_name, quantity, total
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, topic_partition, msg_offset) AS rn
          FROM classified_messages WHERE reject_reason IS NULL) ranked
    WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM store_orders)
), added AS (
    SELECT CAST(order_date AS DATE) AS sales_date, total FROM classified_messages WHERE reject_reason IS NULL
), combined AS (
    SELECT sales_date, total_sales AS amount, order_count AS n, total_sales IS NULL AS poisoned FROM rollup_state
    UNION ALL
    SELECT sales_date, total AS amount, 1 AS n, total IS NULL AS poisoned FROM added
), rollup AS (
    SELECT sales_date, CAST(CASE WHEN bool_or(poisoned) THEN NULL ELSE SUM(amount) END AS DECIMAL(20, 2)) AS total_sales,
           CAST(SUM(n) AS BIGINT) AS order_count
    FROM combined GROUP BY sales_date
), params AS (
    SELECT CAST(MAX(timezone('UTC', broker_ts)) AS DATE) AS as_of FROM order_messages
), top AS (
    SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(total) AS DECIMAL(20, 2)) AS total_revenue
    FROM facts GROUP BY product_name
    ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
), ranked_top AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS FIRST) AS rk FROM top
), trend AS (
    SELECT * FROM rollup WHERE sales_date >= (SELECT as_of FROM params) - 7
)
SELECT
    (SELECT CAST(COALESCE(SUM(total), 0) AS DOUBLE) FROM facts) AS total_sales,
    (SELECT CAST(COALESCE(SUM(total_sales), 0) AS DOUBLE) FROM rollup WHERE sales_date = (SELECT as_of FROM params))
        AS today_sales,
    (SELECT CAST(COALESCE(SUM(order_count), 0) AS BIGINT) FROM rollup WHERE sales_date = (SELECT as_of FROM params))
        AS today_orders,
    (SELECT COALESCE(list({'name': product_name, 'quantity': total_quantity, 'revenue': CAST(total_revenue AS DOUBLE)}
                          ORDER BY rk), [])
     FROM ranked_top) AS top_products,
    (SELECT COALESCE(list({'date': strftime(sales_date, '%Y-%m-%d'), 'sales': CAST(total_sales AS DOUBLE),
                           'orders': order_count} ORDER BY sales_date), [])
     FROM trend) AS sales_trend
