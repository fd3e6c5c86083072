SELECT source_id, count(*) AS row_count FROM stored_rows GROUP BY source_id
