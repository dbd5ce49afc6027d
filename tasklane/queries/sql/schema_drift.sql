SELECT field_name, CASE coalesce(types[list_position(names, field_name)], 'absent')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'absent' THEN 'absent'
        ELSE 'number'
    END AS kind,
    list_contains({{field_names}}, field_name) AS declared,
    count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM (
    SELECT msg_ts, names, types, unnest(list_distinct(names || {{field_names}})) AS field_name
    FROM ({{main_messages}})
    WHERE names IS NOT NULL
)
GROUP BY ALL
