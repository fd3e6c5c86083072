SELECT *, (amount - median) / greatest(mad, 1) AS score
FROM (
    SELECT *, median(abs(amount - median)) OVER (PARTITION BY source_id, measure) AS mad
    FROM (
        SELECT *, median(CAST(amount AS DOUBLE)) OVER (PARTITION BY source_id, measure) AS median
        FROM year_cells WHERE amount IS NOT NULL QUALIFY count(*) OVER (PARTITION BY source_id, measure) >= 8
    )
)
WHERE abs(amount - median) > 10 * greatest(mad, 1)
