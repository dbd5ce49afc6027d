SELECT * FROM ({{salvaged_records}})
