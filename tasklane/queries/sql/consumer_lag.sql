WITH committed AS (
    SELECT consumer, topic, partition_id, max(end_offset) AS committed_offset
    FROM stream_checkpoints
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
), offered AS (
    SELECT *, msg_offset >= coalesce(committed_offset, msg_offset) AS unread
    FROM (SELECT DISTINCT topic, partition_id, msg_offset, msg_ts FROM topic_messages)
    JOIN (SELECT DISTINCT consumer, topic FROM stream_checkpoints) USING (topic)
    LEFT JOIN committed USING (consumer, topic, partition_id)
)
SELECT consumer, topic, partition_id, committed_offset, max(msg_offset) + 1 AS log_end_offset,
    count(*) FILTER (unread) AS pending, min(msg_ts) FILTER (unread) AS oldest_pending
FROM offered
GROUP BY ALL
