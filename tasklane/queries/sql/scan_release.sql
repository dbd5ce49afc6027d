SELECT row_id, {{record_fields}} FROM ({{release_records}}) WHERE config = 'python' AND age = 1
