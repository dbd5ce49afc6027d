WITH closing AS (
    SELECT task_id, msg_day, count(*) AS writes, first([{{record_fields}}] {{newest_first}}) AS content
    FROM ({{main_messages}})
    WHERE reason IS NULL
    GROUP BY task_id, msg_day
)
SELECT msg_day, CAST(sum(writes) AS BIGINT) AS messages, count(*) FILTER (earlier IS NULL) AS added,
    count(earlier) FILTER (earlier IS DISTINCT FROM content) AS changed,
    count(earlier) FILTER (earlier IS NOT DISTINCT FROM content) AS unchanged
FROM (SELECT *, lag(content) OVER (PARTITION BY task_id ORDER BY msg_day) AS earlier FROM closing)
GROUP BY msg_day
