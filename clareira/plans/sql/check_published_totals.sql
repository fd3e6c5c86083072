SELECT *, published - state_sum AS gap
FROM (
    SELECT source_id, scraped_at, row_no, ano, max(amount) FILTER (measure = 'area_total') AS published,
           CAST(sum(amount) FILTER (measure <> 'area_total') AS BIGINT) AS state_sum
    FROM staged_cells WHERE NOT is_footer
    GROUP BY source_id, scraped_at, row_no, ano HAVING count(amount) = 10
)
WHERE published <> state_sum
