WITH released AS (
    FROM ({{release_records}}) WHERE task_id <> ''
), expected AS (
    SELECT {{record_fields}}
    FROM released
    WHERE age = 1
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY row_id DESC) = 1
)
SELECT {{record_fields}}, CASE
    WHEN earlier IS NULL THEN 'added'
    WHEN earlier IS DISTINCT FROM [{{record_fields}}] THEN 'replaced'
    ELSE 'kept'
END AS action
FROM expected
LEFT JOIN (SELECT task_id, [{{record_fields}}] AS earlier FROM stored_tasks) USING (task_id)
UNION ALL
SELECT {{record_fields}}, 'kept'
FROM stored_tasks
WHERE task_id NOT IN (SELECT task_id FROM released)
