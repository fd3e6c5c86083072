SELECT source_id, period AS ano, CAST(count(*) AS INTEGER) AS missing_count,
       string_agg(measure, ',' ORDER BY place NULLS FIRST) AS missing_columns
FROM stored_cells LEFT JOIN measure_names USING (measure) WHERE missing GROUP BY source_id, period
