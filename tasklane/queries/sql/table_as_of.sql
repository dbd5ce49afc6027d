SELECT {{record_fields}}, msg_ts AS written_at
FROM ({{main_rows}})
WHERE reason IS NULL AND msg_ts < TIMESTAMPTZ '2024-04-27 00:00:00+00'
QUALIFY {{is_newest}}
