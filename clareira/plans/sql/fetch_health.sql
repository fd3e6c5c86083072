SELECT *, CAST(ok AS DOUBLE) / nullif(fetches - redirects, 0) AS ok_share
FROM (
    SELECT publisher, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS fetches,
           count(DISTINCT source_id) AS sources, count(*) FILTER (status = 200) AS ok,
           count(*) FILTER (status IN (301, 302, 303, 307, 308)) AS redirects,
           count(*) FILTER (status IS NULL) AS no_response,
           count(*) FILTER (status NOT IN (200, 301, 302, 303, 307, 308)) AS http_errors,
           CAST(sum(coalesce(octet_length(page_bytes), 0)) AS BIGINT) AS body_bytes
    FROM page_fetches LEFT JOIN sites USING (source_id) GROUP BY ALL
)
