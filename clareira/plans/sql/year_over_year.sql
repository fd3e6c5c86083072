SELECT this.*, earlier.amount AS previous_amount,
       CAST(100 * (CAST(this.amount AS BIGINT) - earlier.amount) AS DOUBLE) / nullif(earlier.amount, 0) AS pct,
       CASE WHEN pct < 0 THEN 'decrease' WHEN pct >= 0 THEN 'no_decrease' END AS direction
FROM year_cells this
LEFT JOIN year_cells earlier
  ON earlier.source_id = this.source_id AND earlier.measure = this.measure AND earlier.year_no = this.year_no - 1
