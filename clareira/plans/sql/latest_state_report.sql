SELECT source_id, estado, total, CAST(total AS VARCHAR) AS label, sort_no
FROM state_sums QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY source_id)
