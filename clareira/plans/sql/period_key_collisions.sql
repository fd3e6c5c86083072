SELECT source_id, scraped_at, ano, count(*) AS row_count, count(DISTINCT raw_ano) AS spellings,
       max(row_no) AS kept_row_no, last(area_total ORDER BY row_no) AS kept_total,
       CAST(coalesce(sum(area_total), 0) AS BIGINT) AS summed_total
FROM body WHERE ano <> '' GROUP BY source_id, scraped_at, ano HAVING count(*) > 1
