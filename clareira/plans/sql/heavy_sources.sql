SELECT source_id, count(*) AS messages, CAST(sum(count(*)) OVER () AS BIGINT) AS topic_rows
FROM topic_messages WHERE topic = 'dados' GROUP BY source_id QUALIFY 100 * messages > topic_rows
