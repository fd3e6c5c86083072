SELECT source_id, scraped_at, row_no, $columns FROM loadable
WHERE COLUMNS(string_split('$measures', ', ')) <> ''
