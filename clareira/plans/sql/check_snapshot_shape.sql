SELECT source_id, scraped_at, delivered_rows, distinct_rows, distinct_rows - 1 AS body_rows,
       footer_ok, empty_keys, periods, distinct_rows - 1 - empty_keys - periods AS overwritten_rows
FROM (SELECT source_id, scraped_at, count(*) AS delivered_rows FROM staged_rows GROUP BY ALL)
JOIN (
    SELECT source_id, scraped_at, count(*) AS distinct_rows,
           count(*) FILTER (is_footer AND starts_with(ano, 'Var.')) > 0 AS footer_ok,
           count(*) FILTER (NOT is_footer AND period IS NULL) AS empty_keys,
           count(DISTINCT period) FILTER (NOT is_footer) AS periods
    FROM (SELECT *, nullif(regexp_replace(ano, '[^0-9-]', '', 'g'), '') AS period FROM staged)
    GROUP BY source_id, scraped_at
) USING (source_id, scraped_at)
