SELECT source_id, measure, count(*) AS years, min(amount) AS min_value, max(amount) AS max_value,
       first(year_no ORDER BY amount, year_no) AS min_year,
       first(year_no ORDER BY amount DESC, year_no) AS max_year,
       first(ties ORDER BY amount) AS min_ties, first(ties ORDER BY amount DESC) AS max_ties
FROM (SELECT *, count(*) OVER (PARTITION BY source_id, measure, amount) AS ties FROM year_cells)
WHERE amount IS NOT NULL GROUP BY source_id, measure
