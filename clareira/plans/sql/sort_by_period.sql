SELECT source_id, scraped_at, ano, total, sort_no FROM period_bands
