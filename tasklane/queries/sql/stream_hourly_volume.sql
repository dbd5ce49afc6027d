SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', msg_ts))) AS hour_start,
    count(*) AS row_count,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    count(reason) AS rejected
FROM ({{parsed_messages}})
GROUP BY topic, hour_start
