WITH lines AS (
    SELECT *, min(line_id) FILTER (reason IS NOT NULL) OVER (PARTITION BY config) AS stop_line_id
    FROM ({{parsed_lines}})
    WHERE split = 'test'
)
SELECT config, count(*) AS line_count,
    count(*) FILTER (stop_line_id IS NULL OR line_id < stop_line_id) AS published,
    stop_line_id, min(lacking[1]) FILTER (line_id = stop_line_id) AS stop_field
FROM lines
GROUP BY config, stop_line_id
