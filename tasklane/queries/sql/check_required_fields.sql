SELECT line_id, config, split, reason,
    CASE WHEN reason = 'missing_fields' THEN array_to_string(lacking, ',') END AS missing
FROM ({{parsed_lines}})
WHERE reason IS NOT NULL
