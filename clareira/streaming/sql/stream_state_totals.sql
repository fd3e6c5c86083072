SELECT source_id, estado, count(*) AS years, count(*) - count(amount) AS unreadable_years,
       CAST(sum(amount) AS BIGINT) AS total
FROM newest_sent WHERE regexp_full_match(period, '[0-9]{4}') GROUP BY source_id, estado
