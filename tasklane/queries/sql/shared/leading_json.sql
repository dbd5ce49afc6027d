-- The first complete JSON value of `text`. Before trailing text, it may nest up to 6 levels deep.
try_cast(CASE WHEN json_valid(text) THEN text ELSE regexp_extract(
    text,
    '^[ \t\r\n]*(?:"(?:[^"\\]|\\.)*"|'
    || repeat('[\[{](?:' || {{json_filler}} || '|', 5)
    || '[\[{](?:' || {{json_filler}} || repeat(')*[\]}]', 6) || ')'
) END AS JSON)
