SELECT source_id, count(*) AS messages, count(*) FILTER (delay > 3600000000) AS late_over_hour,
       count(*) FILTER (delay > 86400000000) AS late_over_day, max(delay) AS max_delay_us
FROM (
    SELECT source_id, epoch_us(max(sent_at) OVER (ORDER BY msg_offset)) - epoch_us(sent_at) AS delay
    FROM (SELECT DISTINCT msg_offset, source_id, sent_at FROM topic_messages WHERE topic = 'dados')
)
GROUP BY source_id
