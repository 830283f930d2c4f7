WITH params AS (
    SELECT MAX(sales_date) AS as_of FROM rollup_state
), top AS (
    SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(total) AS DECIMAL(20, 2)) AS total_revenue
    FROM store_orders GROUP BY product_name
    ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
), ranked_top AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS FIRST) AS rk FROM top
), trend AS (
    SELECT * FROM rollup_state WHERE sales_date >= (SELECT as_of FROM params) - 7
)
SELECT
    (SELECT CAST(COALESCE(SUM(total), 0) AS DOUBLE) FROM store_orders) AS total_sales,
    (SELECT CAST(COALESCE(SUM(total_sales), 0) AS DOUBLE) FROM rollup_state WHERE sales_date = (SELECT as_of FROM params))
        AS today_sales,
    (SELECT CAST(COALESCE(SUM(order_count), 0) AS BIGINT) FROM rollup_state WHERE sales_date = (SELECT as_of FROM params))
        AS today_orders,
    (SELECT COALESCE(list({'name': product_name, 'quantity': total_quantity, 'revenue': CAST(total_revenue AS DOUBLE)}
                          ORDER BY rk), [])
     FROM ranked_top) AS top_products,
    (SELECT COALESCE(list({'date': strftime(sales_date, '%Y-%m-%d'), 'sales': CAST(total_sales AS DOUBLE),
                           'orders': order_count} ORDER BY sales_date), [])
     FROM trend) AS sales_trend
