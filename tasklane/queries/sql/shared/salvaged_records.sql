WITH wrappers AS (
    SELECT partition_id, msg_offset, msg_ts, CASE json_type(doc)
        WHEN 'ARRAY' THEN list_transform(
            json_extract(doc, '$[*]'), lambda element: CAST(element AS VARCHAR))
        WHEN 'VARCHAR' THEN [json_extract_string(doc, '$')]
    END AS offers
    FROM ({{main_messages}})
), offered AS (
    SELECT partition_id, msg_offset, msg_ts, unnest(offers) AS text,
        CAST(generate_subscripts(offers, 1) - 1 AS INTEGER) AS element_no
    FROM wrappers
)
SELECT partition_id, msg_offset, element_no, msg_ts, {{record_from_members}}
FROM (SELECT *, {{members}} FROM (SELECT *, {{leading_json}} AS doc FROM offered))
WHERE task_id <> ''
