WITH cells AS (
    SELECT task_id, unnest({{field_names}}) AS field_name, request_id,
        unnest(earlier) AS old_value, unnest(content) AS new_value
    FROM (SELECT task_id, request_id, [{{record_fields}}] AS content FROM ({{winning_requests}}))
    JOIN (SELECT task_id, [{{record_fields}}] AS earlier FROM stored_tasks) USING (task_id)
)
SELECT *, CASE
    WHEN new_value IS NULL THEN 'erased' WHEN old_value IS NULL THEN 'filled' ELSE 'replaced'
END AS effect
FROM cells
WHERE old_value IS DISTINCT FROM new_value
