WITH expected AS (
    SELECT task_id, [{{record_fields}}] AS content
    FROM ({{release_records}})
    WHERE age = 1 AND task_id <> ''
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY row_id DESC) = 1
)
SELECT task_id, CASE
    WHEN earlier IS NULL THEN 'missing' WHEN content IS NULL THEN 'extra' ELSE 'different'
END AS status, CASE WHEN status = 'different' THEN {{differing_names}} END AS differing_fields
FROM expected
FULL JOIN (SELECT task_id, [{{record_fields}}] AS earlier FROM stored_tasks) USING (task_id)
WHERE content IS DISTINCT FROM earlier
