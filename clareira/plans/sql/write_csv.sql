SELECT source_id, nullif(COLUMNS(string_split('$columns', ', ')), '') FROM stored_rows
