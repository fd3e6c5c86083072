SELECT source_id, scraped_at, row_no, regexp_replace(COLUMNS(string_split('$columns', ', ')), '[^0-9-]', '', 'g')
FROM staged_rows
