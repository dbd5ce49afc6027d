SELECT {{record_fields}} FROM stored_tasks WHERE task_id <> ''
