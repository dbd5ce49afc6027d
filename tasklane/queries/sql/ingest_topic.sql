SELECT {{record_fields}} FROM ({{main_rows}}) WHERE reason IS NULL QUALIFY {{is_newest}}
