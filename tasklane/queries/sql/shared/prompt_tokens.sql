regexp_extract_all(prompt, '[^ \t-\r]+')
