WITH texts AS (
    SELECT task_id, prompt, unnest(outputs).generated_text AS text
    FROM (SELECT DISTINCT * FROM model_responses)
), answers AS (
    SELECT task_id, regexp_replace(
        CASE WHEN starts_with(text, prompt) THEN substr(text, length(prompt) + 1) ELSE text END,
        '[ \t-\r]', '', 'g') AS code
    FROM texts
), matches AS (
    SELECT task_id, CASE
        WHEN code = '' THEN 'blank'
        WHEN code = regexp_replace(canonical_solution, '[ \t-\r]', '', 'g') THEN 'canonical'
        WHEN code = regexp_replace(buggy_solution, '[ \t-\r]', '', 'g') THEN 'buggy'
        WHEN code IS NOT NULL THEN 'unmatched'
    END AS kind
    FROM stored_tasks LEFT JOIN answers USING (task_id)
)
SELECT task_id, count(kind) AS completions, count(*) FILTER (kind = 'canonical') AS canonical,
    count(*) FILTER (kind = 'buggy') AS buggy, count(*) FILTER (kind = 'blank') AS blank,
    count(*) FILTER (kind = 'unmatched') AS unmatched
FROM matches
GROUP BY task_id
