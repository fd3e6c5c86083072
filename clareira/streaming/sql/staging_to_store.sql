SELECT source_id, $columns FROM newest_loadable
