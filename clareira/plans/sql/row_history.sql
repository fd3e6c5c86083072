SELECT source_id, ano, CAST(row_number() OVER in_time AS INTEGER) AS version_no,
       scraped_at AS valid_from, lead(scraped_at) OVER in_time AS valid_to, $measures
FROM (
    SELECT * FROM last_of_period
    QUALIFY [$measures] IS DISTINCT FROM lag([$measures]) OVER (PARTITION BY source_id, ano ORDER BY scraped_at)
)
WINDOW in_time AS (PARTITION BY source_id, ano ORDER BY scraped_at)
