WITH RECURSIVE answers AS (
    SELECT url, status, CASE WHEN status IN (301, 302, 303, 307, 308) THEN redirect_url END AS target
    FROM page_fetches QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
walk (source_id, url, hops) AS (
    SELECT source_id, url, 0 FROM sites
    UNION ALL
    SELECT source_id, target, hops + 1 FROM walk JOIN answers USING (url) WHERE target IS NOT NULL AND hops < 30
)
SELECT source_id,
       CASE WHEN target IS NOT NULL THEN 'too_many' WHEN answers.url IS NULL THEN 'unfetched'
            ELSE 'resolved' END AS outcome,
       if(target IS NULL, walk.url, NULL) AS final_url, if(target IS NULL, walk.hops, NULL) AS hops,
       if(target IS NULL, status, NULL) AS final_status
FROM walk LEFT JOIN answers ON answers.url = walk.url
QUALIFY walk.hops = max(walk.hops) OVER (PARTITION BY source_id)
