SELECT *, CASE WHEN total = min(total) OVER source THEN 'min' WHEN total = max(total) OVER source THEN 'max'
               WHEN total IS NOT NULL THEN 'within' END AS band
FROM (
    SELECT source_id, period AS ano,
           TRY_CAST(regexp_replace(last(area_total ORDER BY msg_offset), '[^0-9-]', '', 'g') AS INTEGER) AS total
    FROM plain WHERE regexp_full_match(period, '[0-9]{4}') GROUP BY source_id, period
)
WINDOW source AS (PARTITION BY source_id)
