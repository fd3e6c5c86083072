SELECT source_id, scraped_at, measure, sort_no, cell, pct,
       CASE WHEN pct < 0 THEN 'decrease' WHEN pct >= 0 THEN 'no_decrease' END AS direction
FROM footer_cells
