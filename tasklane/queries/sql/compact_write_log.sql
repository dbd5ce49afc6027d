WITH writes AS (
    SELECT DISTINCT *, requested_at < TIMESTAMPTZ '2024-04-30 00:00:00+00' AS is_old
    FROM insert_requests
    WHERE task_id <> ''
)
SELECT request_id, requested_at, {{record_fields}}
FROM writes
QUALIFY NOT is_old OR row_number() OVER (
    PARTITION BY task_id, is_old ORDER BY requested_at DESC, request_id DESC) = 1
