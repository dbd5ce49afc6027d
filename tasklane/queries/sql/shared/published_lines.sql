SELECT * FROM ({{parsed_lines}}) WHERE config = 'python' AND split = 'test' AND reason IS NULL
