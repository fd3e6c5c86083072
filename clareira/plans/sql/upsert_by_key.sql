SELECT source_id, $columns
FROM (SELECT * FROM stored_rows UNION ALL BY NAME SELECT * FROM staged WHERE ano <> '')
QUALIFY row_number() OVER (PARTITION BY source_id, ano ORDER BY scraped_at DESC NULLS LAST, row_no DESC) = 1
