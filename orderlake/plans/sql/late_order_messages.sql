SELECT seq, order_id, order_date, broker_ts,
       CAST(CAST(timezone('UTC', broker_ts) AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS days_late
FROM classified_messages
WHERE reject_reason IS NULL AND CAST(order_date AS DATE) < CAST(timezone('UTC', broker_ts) AS DATE)
