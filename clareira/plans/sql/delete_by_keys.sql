SELECT source_id, ano, requests, confirmed,
       CASE WHEN stored_rows.ano IS NULL THEN 'not_found' WHEN confirmed > 0 THEN 'deleted'
            ELSE 'cancelled' END AS outcome
FROM (
    SELECT source_id, ano, count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (answer IN ('s', 'S')) AS confirmed
    FROM delete_requests GROUP BY source_id, ano
) LEFT JOIN stored_rows USING (source_id, ano)
