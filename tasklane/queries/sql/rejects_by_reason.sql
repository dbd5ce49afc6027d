SELECT *, rejected / day_messages AS share
FROM (
    SELECT msg_day, reason, count(*) AS rejected,
        CAST(sum(count(*)) OVER (PARTITION BY msg_day) AS BIGINT) AS day_messages
    FROM ({{main_messages}})
    GROUP BY msg_day, reason
)
WHERE reason IS NOT NULL
