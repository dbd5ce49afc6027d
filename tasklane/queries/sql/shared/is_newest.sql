row_number() OVER (PARTITION BY task_id {{newest_first}}) = 1
