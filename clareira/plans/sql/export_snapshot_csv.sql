SELECT source_id, scraped_at, count(*) AS records,
       replace('$columns', ' ', '') || e'\r\n' || string_agg(line || e'\r\n', '' ORDER BY row_no) AS csv_text
FROM (
    SELECT source_id, scraped_at, row_no,
           array_to_string([
               CASE WHEN regexp_matches(cell, '[",\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                    ELSE coalesce(cell, '') END
               FOR cell IN [$columns]
           ], ',') AS line
    FROM staged QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY source_id)
)
GROUP BY source_id, scraped_at
