SELECT report_month, source_id, estado, scraped_at, total
FROM (SELECT DISTINCT CAST(date_trunc('month', scraped_at) AS DATE) AS report_month FROM staged)
JOIN state_sums ON scraped_at < report_month + INTERVAL 1 MONTH
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY report_month, source_id)
