WITH upserted AS (
    SELECT source_id, $columns FROM newest_loadable
    UNION ALL
    SELECT source_id, $columns FROM stored_rows ANTI JOIN newest_loadable USING (source_id, ano)
),
recount AS (
    SELECT source_id, measure,
           CAST(coalesce(sum(TRY_CAST(regexp_replace(cell, '[^0-9-]', '', 'g') AS INTEGER)), 0) AS BIGINT) AS new_total
    FROM upserted UNPIVOT INCLUDE NULLS (cell FOR measure IN ($states))
    WHERE regexp_full_match(ano, '[0-9]{4}') GROUP BY ALL
)
SELECT source_id, measure AS estado, CAST(coalesce(total, 0) AS BIGINT) AS old_total,
       new_total - old_total AS delta, new_total
FROM recount
LEFT JOIN (SELECT source_id, measure, sum(amount) AS total FROM year_cells GROUP BY ALL) USING (source_id, measure)
