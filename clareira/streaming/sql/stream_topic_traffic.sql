SELECT topic, date_trunc('hour', sent_at) AS hour_start,
       coalesce(TRY(decode(msg_key)), replace(decode(msg_key, 'replace'), '?', chr(65533))) AS key_text,
       count(*) AS messages, CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS payload_bytes,
       count(*) FILTER (is_corrupt) AS corrupt
FROM decoded_log GROUP BY ALL
