WITH years AS (
    SELECT source_id, year_no, list(measure) FILTER (amount IS NULL) AS absent,
           CAST(sum(CASE WHEN measure = 'area_total' THEN amount ELSE -CAST(amount AS BIGINT) END) AS BIGINT) AS rest
    FROM year_cells GROUP BY source_id, year_no
)
SELECT source_id, year_no, absent[1] AS estado, rest AS repaired,
       (SELECT avg(CAST(rest = 0 AS INTEGER)) FROM years complete
        WHERE complete.source_id = years.source_id AND complete.absent IS NULL) AS reliability
FROM years WHERE len(absent) = 1 AND absent[1] <> 'area_total' AND rest >= 0
