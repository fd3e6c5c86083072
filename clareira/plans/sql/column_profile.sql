SELECT measure AS column_name, count(period) AS row_count, count(period) - count(cell) AS null_cells,
       count(*) FILTER (missing) AS missing_cells,
       count(*) FILTER (NOT missing AND amount IS NULL) AS unreadable_cells,
       count(DISTINCT cell) AS distinct_texts, min(amount) AS min_number, max(amount) AS max_number,
       CAST(max(length(cell)) AS INTEGER) AS max_length
FROM (SELECT unnest(string_split('$columns', ', ')) AS measure) LEFT JOIN stored_cells USING (measure)
GROUP BY measure
