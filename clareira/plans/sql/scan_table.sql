SELECT source_id, $columns FROM stored_rows
