SELECT CAST(3 - bit_count(grouping(theme, year_no, measure)) AS INTEGER) AS depth, theme, year_no, measure AS estado,
       CAST(sum(amount) AS BIGINT) AS total, count(*) AS figures, count(DISTINCT source_id) AS sources
FROM themed_cells WHERE measure <> 'area_total'
GROUP BY ROLLUP (theme, year_no, measure) HAVING count(*) > 0
