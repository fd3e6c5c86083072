SELECT source_id, scraped_at, estado, total, sort_no FROM state_sums
