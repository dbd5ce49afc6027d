SELECT * REPLACE (
    CASE WHEN 'import' IN names THEN texts[list_position(names, 'import')] ELSE '' END AS import_,
    CASE WHEN 'test_setup' IN names THEN test_setup ELSE '' END AS test_setup
), CASE
    WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
    WHEN names IS NULL THEN 'malformed'
    WHEN len(lacking) > 0 THEN 'missing_fields'
END AS reason
FROM (
    SELECT *, {{record_from_members}}, list_filter(
        {{field_names}},
        lambda name: name NOT IN ('import_', 'test_setup') AND NOT list_contains(names, name)
    ) AS lacking
    FROM (
        SELECT *, {{members}}
        FROM (SELECT *, {{leading_json}} AS doc FROM (SELECT *, item_json AS text FROM dataset_lines))
    )
)
