SELECT CAST(year(scraped_at) - TRY_CAST(ano AS INTEGER) AS INTEGER) AS age_years, count(*) AS revised,
       count(*) FILTER (step > 0) AS raised, CAST(sum(step) AS BIGINT) AS net_change,
       CAST(sum(abs(step)) AS DOUBLE) / nullif(sum(abs(CAST(old_value AS BIGINT))), 0) AS size
FROM (SELECT *, CAST(new_value AS BIGINT) - old_value AS step FROM revised_cells)
WHERE step IS NOT NULL AND regexp_full_match(ano, '[0-9]{4}') GROUP BY ALL
