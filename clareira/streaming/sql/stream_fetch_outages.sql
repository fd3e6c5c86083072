WITH attempts AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed,
           count(*) FILTER (status = 200) OVER in_time AS run_no, lead(fetched_at) OVER in_time AS next_at,
           row_number() OVER in_time AS place
    FROM page_fetches WHERE coalesce(status NOT IN (301, 302, 303, 307, 308), true)
    WINDOW in_time AS (PARTITION BY source_id ORDER BY fetched_at, fetch_id)
)
SELECT source_id, first(fetch_id ORDER BY place) AS first_fetch_id, min(fetched_at) AS started_at,
       list(fetched_at ORDER BY place)[4] AS alert_at, count(*) AS failures,
       last(status ORDER BY place) AS last_status, last(next_at ORDER BY place) AS recovered_at
FROM attempts WHERE failed GROUP BY source_id, run_no HAVING count(*) >= 4
