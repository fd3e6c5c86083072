SELECT *, CASE WHEN pct < 0 THEN 'decrease' WHEN pct >= 0 THEN 'no_decrease' END AS direction
FROM (
    SELECT source_id, scraped_at, measure, sort_no,
           TRY_CAST(regexp_replace(cell, '[^0-9-]', '', 'g') AS DOUBLE) + 0.0 AS pct
    FROM footer_cells
)
