SELECT source_id, rows_before, invalid_rows, if(confirmed, invalid_rows, 0) AS deleted_rows,
       rows_before - deleted_rows AS rows_after,
       CASE WHEN invalid_rows = 0 THEN 'nothing_found' WHEN confirmed THEN 'deleted'
            ELSE 'cancelled' END AS outcome
FROM (
    SELECT source_id, count(*) AS rows_before, count(invalid_keys.ano) AS invalid_rows,
           source_id IN (SELECT source_id FROM purge_answers WHERE answer IN ('s', 'S')) AS confirmed
    FROM stored_rows LEFT JOIN invalid_keys USING (source_id, ano) GROUP BY source_id
)
