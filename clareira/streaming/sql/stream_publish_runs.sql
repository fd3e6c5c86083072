SELECT source_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY source_id ORDER BY sent_at) AS run_no
    FROM (
        SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY source_id ORDER BY sent_at)) AS gap
        FROM (SELECT DISTINCT msg_offset, source_id, sent_at FROM topic_messages WHERE topic = 'dados')
    )
)
GROUP BY source_id, run_no
