WITH best AS (
    SELECT step_id, token_id, exp((logit - max(logit) OVER (PARTITION BY step_id)) / 0.1) AS weight,
        row_number() OVER (PARTITION BY step_id ORDER BY logit DESC, token_id) AS rank_no
    FROM token_scores
    WHERE isfinite(logit)
    QUALIFY rank_no <= 10
), kept AS (
    SELECT * FROM best
    QUALIFY sum(weight) OVER (PARTITION BY step_id ORDER BY rank_no) - weight
        < 0.95 * sum(weight) OVER (PARTITION BY step_id)
)
SELECT step_id, token_id, CAST(rank_no AS INTEGER) AS rank_no,
    weight / sum(weight) OVER (PARTITION BY step_id) AS probability
FROM kept
