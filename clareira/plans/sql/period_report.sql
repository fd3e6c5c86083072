SELECT source_id, scraped_at, ano, total, band, sort_no FROM period_bands
