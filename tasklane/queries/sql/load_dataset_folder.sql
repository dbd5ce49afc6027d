SELECT line_id, config, split, {{record_fields}} FROM ({{parsed_lines}}) WHERE reason IS NULL
