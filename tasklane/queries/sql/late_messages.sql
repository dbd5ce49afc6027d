SELECT *, max(msg_ts) OVER earlier AS newest_before,
    epoch_us(newest_before) - epoch_us(msg_ts) AS late_micros
FROM (SELECT DISTINCT topic, partition_id, msg_offset, msg_ts FROM topic_messages)
WINDOW earlier AS (
    PARTITION BY topic, partition_id ORDER BY msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY late_micros > 0
