WITH prompts AS (SELECT DISTINCT task_id, prompt FROM ({{main_rows}}) WHERE reason IS NULL)
SELECT task_id, prompt, generated_text FROM prompts JOIN ({{greedy_completions}}) USING (prompt)
