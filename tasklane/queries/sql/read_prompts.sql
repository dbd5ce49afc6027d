SELECT task_id, prompt FROM stored_tasks
