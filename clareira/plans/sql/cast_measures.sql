SELECT source_id, ano,
       TRY_CAST(regexp_replace(COLUMNS(string_split('$measures', ', ')), '[^0-9-]', '', 'g') AS BIGINT)
FROM stored_rows
