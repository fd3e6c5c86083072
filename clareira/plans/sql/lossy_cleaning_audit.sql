SELECT source_id,
       CASE WHEN cell IS NULL OR regexp_full_match(cell, 'None|[\t-\r\x85\pZ]*') THEN 'missing'
            WHEN amount IS NULL THEN 'unreadable'
            WHEN regexp_full_match(cell, '[0-9-]+') THEN 'plain'
            WHEN regexp_full_match(cell, '[0-9]{1,3}([.,\xA0][0-9]{3})+') THEN 'thousands'
            WHEN contains(cell, chr(8722)) THEN 'sign_lost'
            WHEN len(regexp_extract_all(cell, '[0-9]+')) > 1 THEN 'digits_joined'
            ELSE 'decorated' END AS cell_class,
       count(*) AS cells, count(DISTINCT cell) AS distinct_texts
FROM staged_cells WHERE NOT is_footer GROUP BY ALL
