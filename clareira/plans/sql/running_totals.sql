SELECT *, CAST(sum(amount) OVER (PARTITION BY source_id, measure ORDER BY year_no) AS BIGINT) AS cumulative,
       CAST(sum(amount) OVER recent AS DOUBLE) / nullif(count(amount) OVER recent, 0) AS moving_avg,
       CAST(count(amount) OVER recent AS INTEGER) AS years_in_window
FROM year_cells
WINDOW recent AS (PARTITION BY source_id, measure ORDER BY year_no RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
