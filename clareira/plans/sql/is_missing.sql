SELECT source_id, ano,
       coalesce(regexp_full_match(COLUMNS(string_split('$measures', ', ')), 'None|[\t-\r\x85\pZ]*'), true)
FROM stored_rows
