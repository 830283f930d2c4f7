SELECT seq, order_id, order_date, broker_ts,
       CAST(floor((epoch_us(order_date) - epoch_us(broker_ts)) / 1000000) AS BIGINT) AS ahead_seconds
FROM classified_messages
WHERE reject_reason IS NULL AND epoch_us(order_date) > epoch_us(broker_ts)
