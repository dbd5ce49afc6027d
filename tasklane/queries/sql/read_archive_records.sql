SELECT {{record_fields}}, count(*) AS copies FROM ({{main_rows}}) WHERE reason IS NULL GROUP BY ALL
