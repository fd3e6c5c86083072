SELECT source_id, ano, $states FROM stored_rows
