SELECT CAST(place AS INTEGER) AS column_no, column_name, 'string' AS data_type,
    column_name = 'task_id' AS is_key, (SELECT count(*) FROM stored_tasks) AS table_rows
FROM unnest({{field_names}}) WITH ORDINALITY AS fields (column_name, place)
