SELECT source_id, scraped_at, estado, total, CAST(total AS VARCHAR) AS label, sort_no FROM state_sums
