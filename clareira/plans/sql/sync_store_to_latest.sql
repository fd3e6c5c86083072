WITH latest AS (
    SELECT * FROM loadable
    JOIN (SELECT source_id, max(scraped_at) AS scraped_at FROM staged GROUP BY ALL) USING (source_id, scraped_at)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY source_id, ano)
)
SELECT source_id, $columns FROM latest
UNION ALL
SELECT source_id, $columns FROM stored_rows ANTI JOIN latest USING (source_id)
