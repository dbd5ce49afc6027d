SELECT partition_id, msg_offset, nullif(task_id, '') AS task_id, CASE
    WHEN reason IS NOT NULL THEN 'rejected'
    WHEN {{is_newest}} THEN 'stored'
    ELSE 'overwritten'
END AS status, reason
FROM ({{main_messages}})
