SELECT task_id, CAST(len({{prompt_tokens}}) AS INTEGER) AS prompt_tokens,
    CASE WHEN prompt IS NOT NULL THEN greatest(200 - prompt_tokens, 0) END AS room,
    coalesce(room > 0, false) AS can_complete
FROM stored_tasks
