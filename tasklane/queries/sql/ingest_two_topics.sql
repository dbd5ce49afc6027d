SELECT {{record_fields}}, topic
FROM ({{parsed_messages}})
WHERE reason IS NULL AND topic IN ('human_eval_data', 'task_edits')
QUALIFY {{is_newest}}
