SELECT CAST(row_number() OVER (ORDER BY task_id) AS INTEGER) AS row_no, {{record_fields}}
FROM stored_tasks
QUALIFY row_no <= 20
