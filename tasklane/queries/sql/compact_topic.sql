SELECT task_id, partition_id, msg_offset, msg_ts, text AS value,
    count(*) OVER (PARTITION BY task_id) - 1 AS superseded
FROM ({{main_messages}})
WHERE reason IS NULL
QUALIFY {{is_newest}}
