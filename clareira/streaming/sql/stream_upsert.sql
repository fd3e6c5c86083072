WITH writes AS (
    SELECT source_id, period, measure, cell, NULL AS msg_offset FROM stored_cells WHERE measure <> 'ano'
    UNION ALL
    SELECT source_id, period, unnest([estado, 'area_total']),
           regexp_replace(nullif(unnest([valor_estado, area_total]), ''), '[^0-9-]', '', 'g'), msg_offset
    FROM newest_sent
),
cells AS (
    SELECT source_id, period AS ano, measure, first(cell ORDER BY msg_offset DESC NULLS LAST) AS cell
    FROM writes GROUP BY ALL
)
PIVOT cells ON measure IN ($measures) USING max(cell) GROUP BY source_id, ano
