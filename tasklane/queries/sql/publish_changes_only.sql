WITH tasks AS (
    SELECT *, [{{record_fields}}] AS content
    FROM ({{release_records}})
    WHERE task_id <> ''
    QUALIFY row_number() OVER (PARTITION BY config, revision, task_id ORDER BY row_id DESC) = 1
)
SELECT config, CASE WHEN earlier IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    {{record_fields}}
FROM tasks
LEFT JOIN (SELECT config, task_id, content AS earlier FROM tasks WHERE age = 2) USING (config, task_id)
WHERE age = 1 AND content IS DISTINCT FROM earlier
