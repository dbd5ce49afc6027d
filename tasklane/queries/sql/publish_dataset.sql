SELECT 'human_eval_data' AS topic, false AS has_key, {{record_fields}} FROM ({{published_lines}})
