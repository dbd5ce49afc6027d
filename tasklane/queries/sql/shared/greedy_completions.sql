-- Completes each distinct prompt of `prompts` with the best token at every step.
WITH RECURSIVE texts AS (
    SELECT prompt, prompt AS generated_text, {{prompt_tokens}} AS tokens, 0 AS new_tokens,
        CAST(NULL AS VARCHAR) AS stop_reason
    FROM (SELECT DISTINCT prompt FROM prompts WHERE prompt IS NOT NULL)
    UNION ALL (
        WITH growing AS (
            SELECT * FROM texts WHERE stop_reason IS NULL
        ), contexts AS (
            SELECT prompt, distance, tokens[-distance] AS context_token
            FROM (SELECT *, unnest((SELECT list(DISTINCT distance) FROM model_weights)) AS distance
                  FROM growing)
            WHERE distance > 0
        ), best AS (
            SELECT prompt, next_token
            FROM contexts JOIN model_weights USING (context_token, distance)
            GROUP BY prompt, next_token
            QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY sum(weight) DESC, next_token) = 1
        ), steps AS (
            SELECT *, CASE
                WHEN len(tokens) >= 200 THEN 'length'
                WHEN next_token IS NULL THEN 'no_candidates'
                WHEN next_token = '</s>' THEN 'end'
            END AS stop
            FROM growing LEFT JOIN best USING (prompt)
        )
        SELECT prompt, generated_text || CASE WHEN stop IS NULL THEN ' ' || next_token ELSE '' END,
            list_append(tokens, next_token), new_tokens + CAST(stop IS NULL AS INTEGER), stop
        FROM steps
    )
)
SELECT * FROM texts WHERE stop_reason IS NOT NULL
