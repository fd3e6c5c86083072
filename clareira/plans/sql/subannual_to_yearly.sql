SELECT source_id, grain, year_no, count(*) AS periods,
       count(*) = if(grain = 'month', 12, dayofyear(make_date(year_no, 12, 31))) AS is_complete,
       CAST(sum(TRY_CAST(regexp_replace(COLUMNS(string_split('$measures', ', ')), '[^0-9-]', '', 'g') AS INTEGER)) AS BIGINT)
FROM (
    SELECT *, if(length(ano) = 7, 'month', 'day') AS grain,
           CAST(year(TRY_CAST(if(length(ano) = 7, ano || '-01', ano) AS DATE)) AS INTEGER) AS year_no
    FROM stored_rows WHERE regexp_full_match(ano, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
)
WHERE year_no >= 1 GROUP BY source_id, grain, year_no
