ORDER BY msg_ts DESC, topic DESC, partition_id DESC, msg_offset DESC
