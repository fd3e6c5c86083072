SELECT *,
       coalesce(last_ok_fetch < (SELECT max(fetched_at) FROM page_fetches) - INTERVAL 24 HOUR, true) AS is_stale,
       last_file IS NOT NULL AND coalesce(last_message < last_file, true) AS publish_pending
FROM (
    SELECT source_id,
           (SELECT max(fetched_at) FROM page_fetches WHERE source_id = sites.source_id AND status = 200) AS last_ok_fetch,
           (SELECT max(landed_at) FROM csv_files WHERE source_id = sites.source_id) AS last_file,
           (SELECT max(sent_at) FROM topic_messages WHERE source_id = sites.source_id AND topic = 'dados') AS last_message,
           (SELECT max(year_no) FROM year_cells WHERE source_id = sites.source_id) AS last_stored_year
    FROM sites
)
