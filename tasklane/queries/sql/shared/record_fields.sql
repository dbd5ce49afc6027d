task_id, {{value_fields}}
