SELECT source_id, year_no, measure AS estado, amount,
       amount / CAST(nullif(sum(amount) OVER (PARTITION BY source_id, year_no), 0) AS DOUBLE) AS share,
       CAST(rank() OVER (PARTITION BY source_id, year_no ORDER BY amount DESC) AS INTEGER) AS state_rank
FROM year_cells WHERE amount IS NOT NULL AND measure <> 'area_total'
