SELECT config, revision, count(row_id) AS messages,
    count(row_id) FILTER (coalesce(task_id, '') = '') AS without_id,
    count(DISTINCT nullif(task_id, '')) AS tasks
FROM (SELECT config, max(revision) AS revision FROM dataset_releases GROUP BY config)
LEFT JOIN ({{release_records}}) USING (config, revision)
GROUP BY config, revision
