SELECT task_id, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS accepted_rows
FROM ({{main_rows}})
WHERE reason IS NULL
GROUP BY task_id
QUALIFY estimated_rows * 100 >= accepted_rows
