WITH cells AS (
    SELECT task_id, unnest({{field_names}}) AS field_name, strlen(unnest([{{record_fields}}])) AS size
    FROM stored_tasks
)
SELECT field_name, count(task_id) AS row_count, count(task_id) - count(size) AS null_count,
    count(*) FILTER (size = 0) AS empty_count,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes, max(size) AS max_bytes
FROM unnest({{field_names}}) AS fields (field_name) LEFT JOIN cells USING (field_name)
GROUP BY field_name
