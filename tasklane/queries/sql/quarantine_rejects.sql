SELECT partition_id, msg_offset, msg_ts, reason, hex(msg_value) AS value_hex
FROM ({{main_messages}})
WHERE reason IS NOT NULL
