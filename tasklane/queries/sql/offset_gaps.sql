SELECT topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing
FROM topic_messages
QUALIFY missing > 0
