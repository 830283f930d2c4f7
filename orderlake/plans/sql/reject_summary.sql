SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS received_date,
       COALESCE(reject_reason, 'accepted') AS outcome,
       COUNT(*) AS messages
FROM classified_messages
GROUP BY 1, 2
