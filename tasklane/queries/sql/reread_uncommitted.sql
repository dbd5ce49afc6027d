SELECT DISTINCT consumer, batch_id, m.topic, m.partition_id, msg_offset, {{record_fields}}
FROM stream_checkpoints r JOIN ({{parsed_messages}}) m ON {{range_covers_message}}
WHERE committed_at IS NULL
