WITH writes AS (
    SELECT task_id, msg_ts, [{{record_fields}}] AS content, lag(content) OVER in_order AS earlier,
        row_number() OVER in_order AS write_no, count(*) OVER (PARTITION BY task_id) AS total
    FROM ({{main_messages}})
    WHERE reason IS NULL
    WINDOW in_order AS (PARTITION BY task_id ORDER BY msg_ts, partition_id, msg_offset)
)
SELECT task_id, row_number() OVER in_order AS version_no, msg_ts AS valid_from,
    lead(msg_ts) OVER in_order AS valid_to,
    coalesce(lead(write_no) OVER in_order, total + 1) - write_no AS messages,
    CASE WHEN earlier IS NOT NULL THEN {{differing_names}} END AS changed_fields
FROM writes
WHERE content IS DISTINCT FROM earlier
WINDOW in_order AS (PARTITION BY task_id ORDER BY write_no)
