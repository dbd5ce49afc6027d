SELECT * FROM ({{main_rows}})
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset) = 1
