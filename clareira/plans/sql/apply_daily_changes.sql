WITH last_events AS (
    SELECT source_id, ano, CAST(moment AS DATE) AS change_day, cells
    FROM (
        SELECT source_id, ano, scraped_at AS moment, row_no, [$measures] AS cells FROM loadable
        UNION ALL BY NAME
        SELECT source_id, ano, requested_at AS moment FROM delete_requests
        WHERE answer IN ('s', 'S') AND ano IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY source_id, ano, change_day ORDER BY moment DESC, cells IS NULL DESC, row_no DESC
    ) = 1
),
compared AS (
    SELECT source_id, change_day, cells,
           CASE WHEN row_number() OVER of_key = 1 THEN first_cells ELSE lag(cells) OVER of_key END AS earlier
    FROM last_events
    LEFT JOIN (SELECT source_id, ano, [$measures] AS first_cells FROM stored_rows) USING (source_id, ano)
    WINDOW of_key AS (PARTITION BY source_id, ano ORDER BY change_day)
),
counted AS (
    SELECT source_id, change_day,
           count(cells) FILTER (earlier IS NULL) AS inserted,
           count(cells) FILTER (earlier IS NOT NULL AND cells IS DISTINCT FROM earlier) AS updated,
           count(cells) FILTER (cells IS NOT DISTINCT FROM earlier) AS unchanged,
           count(earlier) FILTER (cells IS NULL) AS deleted,
           count(*) FILTER (cells IS NULL AND earlier IS NULL) AS not_found
    FROM compared GROUP BY ALL
)
SELECT *, CAST(
           (SELECT count(*) FROM stored_rows WHERE stored_rows.source_id = counted.source_id)
           + sum(inserted - deleted) OVER (PARTITION BY source_id ORDER BY change_day) AS BIGINT
       ) AS rows_after
FROM counted
