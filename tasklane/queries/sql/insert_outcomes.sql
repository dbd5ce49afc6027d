WITH steps AS (
    SELECT *, coalesce(
        lag(content) OVER (PARTITION BY task_id ORDER BY requested_at, request_id), at_first
    ) AS earlier
    FROM (SELECT DISTINCT *, [{{record_fields}}] AS content FROM insert_requests)
    LEFT JOIN (SELECT task_id, [{{record_fields}}] AS at_first FROM stored_tasks) USING (task_id)
)
SELECT request_id, task_id, CASE
    WHEN coalesce(task_id, '') = '' THEN 'rejected'
    WHEN earlier IS NULL THEN 'inserted'
    WHEN earlier IS DISTINCT FROM content THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM steps
