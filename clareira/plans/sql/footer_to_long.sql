SELECT source_id, scraped_at, measure, sort_no, cell FROM footer_cells
