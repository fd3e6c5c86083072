SELECT source_id, scraped_at, row_no, ano, estado, valor_estado, area_total, is_footer
FROM staged UNPIVOT INCLUDE NULLS (valor_estado FOR estado IN ($states))
