SELECT source_id, scraped_at, measure, pct AS published,
       CAST(100 * (newer - older) AS DOUBLE) / nullif(older, 0) AS computed,
       CASE WHEN pct IS NOT NULL AND newer IS NOT NULL AND older <> 0 THEN coalesce(
           2 * abs(TRY_CAST(trim(cell, '%') AS DECIMAL(24, 10)) * CAST(older AS DECIMAL(19, 0)) - 100 * (newer - older))
               <= abs(older), false)
       END AS agrees
FROM footer_cells
JOIN (
    SELECT source_id, scraped_at, measure,
           list(CAST(amount AS BIGINT) ORDER BY row_no)[-1] AS newer,
           list(CAST(amount AS BIGINT) ORDER BY row_no)[-2] AS older
    FROM staged_cells WHERE NOT is_footer GROUP BY source_id, scraped_at, measure HAVING count(*) >= 2
) USING (source_id, scraped_at, measure)
WHERE starts_with(ano, 'Var.')
