SELECT response_id, CAST(generate_subscripts(outputs, 1) - 1 AS INTEGER) AS seq, task_id,
    'Result: ' || unnest(outputs).generated_text AS result
FROM (SELECT DISTINCT * FROM model_responses)
