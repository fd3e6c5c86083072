SELECT source_id, scraped_at, count(*) AS row_count FROM staged GROUP BY ALL
