WITH resume_points AS (
    SELECT topic, partition_id, max(end_offset) AS resume_at
    FROM stream_checkpoints
    WHERE consumer = 'ingest' AND committed_at IS NOT NULL
    GROUP BY topic, partition_id
), winners AS (
    SELECT * FROM ({{main_rows}}) LEFT JOIN resume_points USING (topic, partition_id)
    WHERE reason IS NULL AND msg_offset >= coalesce(resume_at, msg_offset)
    QUALIFY {{is_newest}}
)
{{over_stored}}
