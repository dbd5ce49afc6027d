-- The names, texts and types of the members of `doc`, last member first; null for other values.
CASE WHEN json_type(doc) = 'OBJECT' THEN list_reverse(json_keys(doc)) END AS names,
list_reverse(json_extract_string(doc, '$.*')) AS texts,
list_reverse(json_type(doc, '$.*')) AS types
