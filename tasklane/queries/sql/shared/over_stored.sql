SELECT {{record_fields}} FROM winners
UNION ALL
SELECT {{record_fields}} FROM stored_tasks ANTI JOIN winners USING (task_id)
