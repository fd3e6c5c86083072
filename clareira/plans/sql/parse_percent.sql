SELECT source_id, scraped_at, measure, sort_no, cell, pct FROM footer_cells
