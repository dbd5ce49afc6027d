SELECT *, CASE
    WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
    WHEN names IS NULL THEN 'malformed'
    WHEN coalesce(task_id, '') = '' THEN 'no_key'
END AS reason
FROM (
    SELECT *, {{record_from_members}}
    FROM (
        SELECT *, {{members}}
        FROM (SELECT *, {{leading_json}} AS doc FROM ({{decoded_messages}}))
    )
)
