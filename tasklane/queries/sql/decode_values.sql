SELECT DISTINCT topic, partition_id, msg_offset, text AS value,
    octet_length(msg_value) AS value_bytes, encode(text) = msg_value AS valid_utf8
FROM ({{decoded_messages}})
