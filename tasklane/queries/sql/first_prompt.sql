SELECT task_id, prompt FROM stored_tasks ORDER BY task_id LIMIT 1
