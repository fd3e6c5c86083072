SELECT source_id, scraped_at, row_no, $columns FROM body
