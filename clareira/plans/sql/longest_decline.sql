WITH falls AS (
    SELECT this.*, earlier.amount AS previous_amount,
           this.year_no - row_number() OVER (PARTITION BY this.source_id, this.measure ORDER BY this.year_no) AS island
    FROM year_cells this
    JOIN year_cells earlier
      ON earlier.source_id = this.source_id AND earlier.measure = this.measure AND earlier.year_no = this.year_no - 1
    WHERE this.amount < earlier.amount
)
SELECT source_id, measure, CAST(count(*) AS INTEGER) AS decreases, min(year_no) - 1 AS from_year,
       max(year_no) AS to_year, max(previous_amount) AS from_amount, min(amount) AS to_amount
FROM falls GROUP BY source_id, measure, island
QUALIFY row_number() OVER (PARTITION BY source_id, measure ORDER BY count(*) DESC, max(year_no) DESC) = 1
