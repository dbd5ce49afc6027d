SELECT {{record_fields}}
FROM (
    SELECT * FROM ({{main_rows}}) WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, 'human_eval_data' AS topic FROM ({{salvaged_records}})
)
QUALIFY row_number() OVER (PARTITION BY task_id {{newest_first}}, element_no DESC) = 1
