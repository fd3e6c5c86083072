WITH ranked AS (
    SELECT source_id, year_no,
           row_number() OVER (PARTITION BY group_id, year_no, figures ORDER BY source_id) = 1 AS is_original
    FROM prints JOIN (SELECT source_id, min(member) AS group_id FROM reach GROUP BY ALL) USING (source_id)
)
SELECT year_no, measure AS estado, CAST(sum(amount) AS BIGINT) AS total,
       CAST(sum(amount) FILTER (is_original) AS BIGINT) AS total_once
FROM year_cells JOIN ranked USING (source_id, year_no)
WHERE measure <> 'area_total' AND amount IS NOT NULL GROUP BY ALL
