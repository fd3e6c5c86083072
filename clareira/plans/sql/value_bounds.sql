SELECT source_id, scraped_at, min(total) AS lowest, max(total) AS highest FROM period_totals GROUP BY ALL
