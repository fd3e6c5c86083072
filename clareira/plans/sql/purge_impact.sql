SELECT source_id, measure AS estado, CAST(sum(amount) AS BIGINT) AS total_before,
       CAST(sum(amount) FILTER (NOT invalid) AS BIGINT) AS total_after,
       count(amount) FILTER (invalid) AS figures_lost
FROM (SELECT *, bool_or(missing) OVER (PARTITION BY source_id, period) AS invalid FROM stored_cells)
WHERE regexp_full_match(period, '[0-9]{4}') AND measure IN (SELECT estado FROM state_names)
GROUP BY source_id, measure HAVING bool_or(invalid)
