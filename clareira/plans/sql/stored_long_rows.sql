SELECT source_id, ano, estado, valor_estado, area_total
FROM stored_rows UNPIVOT INCLUDE NULLS (valor_estado FOR estado IN ($states))
