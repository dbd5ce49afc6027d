SELECT consumer, batch_id, count(msg_offset) AS messages,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    bool_and(committed_at IS NOT NULL) AS is_committed
FROM stream_checkpoints r
LEFT JOIN (SELECT DISTINCT * FROM topic_messages) m ON {{range_covers_message}}
GROUP BY consumer, batch_id
