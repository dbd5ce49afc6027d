m.topic = r.topic AND m.partition_id = r.partition_id
    AND m.msg_offset >= r.start_offset AND m.msg_offset < r.end_offset
