WITH prompts AS (SELECT task_id, prompt FROM stored_tasks)
SELECT task_id, generated_text, new_tokens, stop_reason
FROM prompts JOIN ({{greedy_completions}}) USING (prompt)
