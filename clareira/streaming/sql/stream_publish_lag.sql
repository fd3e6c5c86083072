SELECT file_id, csv_files.source_id, landed_at, count(DISTINCT msg_offset) AS messages,
       min(sent_at) AS first_sent_at, epoch_us(min(sent_at)) - epoch_us(landed_at) AS lag_us
FROM csv_files
LEFT JOIN (SELECT * FROM topic_messages WHERE topic = 'dados') sent
  ON sent.source_id = csv_files.source_id AND sent_at >= landed_at AND sent_at < landed_at + INTERVAL 24 HOUR
GROUP BY file_id, csv_files.source_id, landed_at
