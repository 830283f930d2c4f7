WITH sums AS (SELECT order_date::DATE AS day, sum(total) AS sales FROM store_orders GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sums),
daily AS (SELECT day, coalesce(sales, 0)::DECIMAL(20, 2) AS sales, (coalesce(sales, 0) * 100)::BIGINT::DOUBLE AS cents
          FROM calendar LEFT JOIN sums USING (day)),
earlier AS (SELECT now.day, before.cents, before.day AS earlier_day, dayofweek(before.day) AS weekday
            FROM daily now JOIN daily before ON before.day BETWEEN now.day - 56 AND now.day - 1),
usual AS (SELECT day, weekday, median(cents) AS middle FROM earlier GROUP BY ALL HAVING count(*) = 8),
spreads AS (SELECT day, median(abs(cents - middle)) AS spread FROM earlier JOIN usual USING (day, weekday) GROUP BY day HAVING count(*) = 56)
SELECT day AS sales_date, sales, middle / 100 AS expected_sales, spread / 100 AS spread,
       CASE WHEN spread <> 0 THEN (cents - middle) / spread END AS score,
       CASE WHEN spread = 0 THEN cents <> middle ELSE abs(cents - middle) / spread > 6 END AS unusual
FROM daily JOIN spreads USING (day) JOIN usual USING (day) WHERE weekday = dayofweek(day)
