SELECT source_id, ano, max(ano) OVER (PARTITION BY source_id) AS current_footer
FROM stored_rows
WHERE regexp_full_match(ano, '[0-9]{4}(-[0-9]{2}){0,2}-[0-9]{4}(-[0-9]{2}){0,2}')
QUALIFY ano < current_footer
