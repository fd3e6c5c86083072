SELECT source_id, year_no + 1 AS first_missing,
       lead(year_no) OVER (PARTITION BY source_id ORDER BY year_no) - 1 AS last_missing,
       last_missing - year_no AS gap_years
FROM (SELECT DISTINCT source_id, year_no FROM year_cells) QUALIFY gap_years > 0
