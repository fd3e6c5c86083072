SELECT theme, year_no,
       CAST(row_number() OVER (PARTITION BY theme, year_no ORDER BY amount DESC, source_id) AS INTEGER) AS place,
       source_id, url, amount AS total
FROM themed_cells WHERE measure = 'area_total' QUALIFY place <= 10
