WITH winners AS (
    SELECT * FROM ({{published_lines}})
    WHERE task_id <> ''
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY line_id DESC) = 1
)
{{over_stored}}
