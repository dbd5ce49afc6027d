-- Every delivered row with its text. Damaged bytes are cut into whole characters and into maximal
-- invalid pieces, each of which becomes one U+FFFD.
SELECT *, CAST(timezone('UTC', msg_ts) AS DATE) AS msg_day, coalesce(
    try(decode(msg_value)),
    array_to_string(list_transform(
        regexp_extract_all(
            hex(msg_value),
            '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
            || '|(?:F0[9AB]|F48|F[1-3][89AB]).(?:[89AB].){0,2}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')
) AS text
FROM topic_messages
