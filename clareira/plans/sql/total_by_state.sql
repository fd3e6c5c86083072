SELECT source_id, scraped_at, estado, total FROM state_sums
