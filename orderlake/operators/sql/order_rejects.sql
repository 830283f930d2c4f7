SELECT seq, topic_partition, msg_offset, payload, reject_reason
FROM classified_messages
WHERE reject_reason IS NOT NULL
