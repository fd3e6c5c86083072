SELECT source_id, scraped_at, ano, total, band FROM period_bands
