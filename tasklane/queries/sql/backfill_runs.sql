SELECT {{record_fields}}, run_id, count(*) OVER (PARTITION BY task_id) AS writes
FROM scheduled_runs JOIN ({{release_records}}) USING (config, revision)
WHERE task_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY task_id ORDER BY started_at DESC, run_id DESC, row_id DESC) = 1
