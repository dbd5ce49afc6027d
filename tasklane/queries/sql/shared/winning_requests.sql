SELECT * FROM insert_requests
WHERE task_id <> ''
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY requested_at DESC, request_id DESC) = 1
