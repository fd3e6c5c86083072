SELECT source_id, measure, n AS years, last_year, CAST(sxy AS DOUBLE) / sxx AS slope,
       CAST(sy * sxx + sxy * (n * last_year - sx) AS DOUBLE) / (n * sxx) AS fitted_last,
       CAST(sxy AS DOUBLE) * sxy / nullif(CAST(sxx AS DOUBLE) * syy, 0) AS r2
FROM (
    SELECT source_id, measure, count(*) AS n, max(year_no) AS last_year, sum(x) AS sx, sum(y) AS sy,
           count(*) * sum(x * x) - sum(x) * sum(x) AS sxx,
           count(*) * sum(x * y) - sum(x) * sum(y) AS sxy,
           count(*) * sum(y * y) - sum(y) * sum(y) AS syy
    FROM (SELECT *, CAST(year_no AS HUGEINT) AS x, CAST(amount AS HUGEINT) AS y FROM year_cells)
    WHERE amount IS NOT NULL GROUP BY source_id, measure HAVING count(*) >= 3
)
