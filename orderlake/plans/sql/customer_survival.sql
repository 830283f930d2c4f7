WITH customers AS (
  SELECT customer_id, floor((epoch_us(max(order_date)) - epoch_us(min(order_date))) / 86400000000)::BIGINT AS stay_days,
         DATE '2024-05-31' - max(order_date)::DATE > 180 AS is_lost
  FROM store_orders WHERE customer_id IS NOT NULL GROUP BY ALL),
stays AS (SELECT stay_days, count(*) FILTER (is_lost) AS lost, count(*) FILTER (NOT is_lost) AS still_active FROM customers GROUP BY ALL),
risks AS (SELECT *, sum(lost + still_active) OVER (ORDER BY stay_days DESC)::BIGINT AS at_risk FROM stays)
SELECT stay_days, at_risk, lost, still_active, product(1 - lost / at_risk) OVER (ORDER BY stay_days) AS survival
FROM risks ORDER BY stay_days
