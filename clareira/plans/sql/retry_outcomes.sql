WITH attempts AS (
    SELECT status, lead(status) OVER in_time AS next_status,
           lead(fetched_at) OVER in_time <= fetched_at + INTERVAL 10 MINUTE AS was_retried
    FROM page_fetches WHERE coalesce(status NOT IN (301, 302, 303, 307, 308), true)
    WINDOW in_time AS (PARTITION BY source_id, url ORDER BY fetched_at, fetch_id)
)
SELECT status, count(*) AS failures, count(*) FILTER (was_retried) AS retried,
       count(*) FILTER (was_retried AND next_status = 200) AS rescued,
       rescued / nullif(retried, 0) AS rescue_share
FROM attempts WHERE status IS DISTINCT FROM 200 GROUP BY status
