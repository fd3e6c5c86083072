SELECT msg_offset, source_id, ano, estado,
       lag(valor_estado) OVER (PARTITION BY source_id, ano, estado ORDER BY msg_offset) AS old_value,
       valor_estado AS new_value
FROM plain QUALIFY old_value IS DISTINCT FROM new_value
