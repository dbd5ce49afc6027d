WITH due AS (
    SELECT DISTINCT run_id, task_id, started_at, ended_at
    FROM scheduled_runs JOIN ({{release_records}}) USING (config, revision)
    WHERE task_id <> ''
), sends AS (
    SELECT run_id, task_id,
        coalesce(bool_or(msg_ts BETWEEN started_at AND coalesce(ended_at, msg_ts)), false) AS arrived
    FROM due LEFT JOIN ({{main_rows}}) USING (task_id)
    GROUP BY run_id, task_id
)
SELECT run_id, config, run_state, count(task_id) AS expected,
    count(*) FILTER (arrived) AS delivered, count(*) FILTER (NOT arrived) AS missing,
    min(task_id) FILTER (NOT arrived) AS first_missing
FROM scheduled_runs LEFT JOIN sends USING (run_id)
GROUP BY run_id, config, run_state
