SELECT row_number() OVER (ORDER BY source_id, scraped_at, row_no) AS record_no,
       concat_ws(',', source_id, strftime(scraped_at, '%Y-%m-%d %H:%M:%S.%f'), row_no, array_to_string([
           CASE WHEN regexp_matches(cell, '[",\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                ELSE coalesce(cell, '') END
           FOR cell IN [$columns]
       ], ',')) AS record_text
FROM staged
