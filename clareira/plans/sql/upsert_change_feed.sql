SELECT source_id, ano,
       CASE WHEN differing IS NULL THEN 'insert' WHEN differing = 0 THEN 'unchanged' ELSE 'update' END AS action,
       CAST(differing AS INTEGER) AS changed_cells, old_cells[10] AS old_total, new_cells[10] AS new_total
FROM (
    SELECT *, CASE WHEN old_cells IS NOT NULL
                   THEN len([i FOR i IN range(1, 11) IF old_cells[i] IS DISTINCT FROM new_cells[i]]) END AS differing
    FROM (SELECT source_id, ano, [$measures] AS new_cells FROM newest_loadable)
    LEFT JOIN (SELECT source_id, ano, [$measures] AS old_cells FROM stored_rows) USING (source_id, ano)
)
