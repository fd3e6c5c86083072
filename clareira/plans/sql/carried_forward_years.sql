SELECT source_id, min(year_no) AS first_year, max(year_no) AS last_year,
       CAST(count(*) AS INTEGER) AS years, max(total) AS total
FROM (
    SELECT *, year_no - row_number() OVER (PARTITION BY source_id, figures ORDER BY year_no) AS island
    FROM (
        SELECT source_id, year_no, list(amount ORDER BY measure) AS figures,
               max(amount) FILTER (measure = 'area_total') AS total
        FROM year_cells GROUP BY source_id, year_no HAVING count(amount) > 0
    )
)
GROUP BY source_id, figures, island HAVING count(*) > 1
